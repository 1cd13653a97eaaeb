"""DataFrame operators: projection, casts, mark filters, constraints and state folds."""
