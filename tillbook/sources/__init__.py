"""I/O for CSV deliveries, store tables and shared scratch space."""
