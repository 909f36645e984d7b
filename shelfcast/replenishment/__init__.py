"""Build reorder recommendations, summaries and dashboard views from sales predictions."""
