"""Star schema built from raw daily reports: one fact table plus store and product dimensions."""
