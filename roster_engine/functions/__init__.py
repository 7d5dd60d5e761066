"""Column-level functions: calendar age, exact rounding and JSON field typing."""
