"""Reusable relational operators with size checks and skew-safe aggregation."""
