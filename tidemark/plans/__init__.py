"""Load plans: one table's load and a whole catalog run."""
