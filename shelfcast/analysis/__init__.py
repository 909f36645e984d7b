"""Sales and stockout analyses built on the fact table."""
