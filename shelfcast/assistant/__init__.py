"""Batch inventory assistant that answers a table of questions from warehouse data."""
