"""Column expressions for answer validation, class labels, exact rounding and display formatting."""
