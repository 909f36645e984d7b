"""Unified product recommendations and report extracts from store network and basket data."""
