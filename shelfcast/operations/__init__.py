"""Operational tables updated from managers' form submissions: inventory, decisions and alerts."""
