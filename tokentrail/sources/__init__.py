"""I/O for Parquet and JDBC tables, CSV batches, listing pages and metadata responses."""
