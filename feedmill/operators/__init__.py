"""Generic, feed-agnostic DataFrame transformations.

All operators are designed for skewed data, where a single key may account for a large share of the rows.
"""
