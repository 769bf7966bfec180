"""Column expressions for parsing values, cleaning text and labelling."""
