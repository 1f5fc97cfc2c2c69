"""I/O for source tables, CSV files, warehouse tables and shared scratch space."""
