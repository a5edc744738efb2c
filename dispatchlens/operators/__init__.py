"""Row operators and aggregations over call records."""
