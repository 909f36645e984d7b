"""Grocery baskets: loading them, reorder behaviour, and what is bought together.

Basket ids have nothing to do with the store network's ids.
"""
