"""I/O for splits, CSV deliveries, stored tables and the shared scratch directory."""
