"""I/O for Parquet inputs, CSV files, databases, warehouse tables and scratch space."""
