"""Generic DataFrame operators: numbering, history, merges, as-of joins, checks."""
