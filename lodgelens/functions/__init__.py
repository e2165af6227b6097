"""Column expressions: text rules, price bands and request parsing."""
