"""Column-level building blocks: CSV line grammar, value parsing and billing periods."""
