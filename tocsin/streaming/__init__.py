"""Long-running Structured Streaming versions of the batch jobs.

Log windows are finalized by a watermark, and metrics by the progress of each check or site. Finalized data goes
through the same operators as in batch mode, so a service produces the same rows as its batch job regardless of
micro-batch boundaries or restarts. Rows that arrive too late are written to side tables.
Job state is stored by key, and a micro-batch accesses only the keys for which it has rows or timers.
"""
