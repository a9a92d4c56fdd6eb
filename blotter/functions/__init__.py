"""Column expressions: parsing raw text, text helpers, distances and rates."""
