"""Jobs that connect operators to their output tables. Every job can be interrupted at any point and safely rerun."""
