"""Feature engineering, time-based train/test split, next-day demand model and stockout risk."""
