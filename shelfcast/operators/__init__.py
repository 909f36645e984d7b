"""Domain-independent relational operators.

Each operator stays parallel under heavy key skew.
"""
