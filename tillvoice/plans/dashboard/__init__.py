"""Dashboard metrics. Each response in the report range is counted once."""
