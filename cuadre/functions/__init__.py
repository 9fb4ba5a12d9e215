"""Column-level building blocks: text keys, number parsing and check formulas."""
