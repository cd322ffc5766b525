"""Column expressions: cell parsing, text rules, exact rounding and score formulas."""
