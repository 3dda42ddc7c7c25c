"""Output sinks: fault-tolerant tables with idempotent writes, the outbox, and CSV exports."""
