"""Reusable DataFrame operators. All are independent of the works schema and designed for skewed keys."""
