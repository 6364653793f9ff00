"""Table maintenance and the end-to-end monthly jobs that write tables."""
