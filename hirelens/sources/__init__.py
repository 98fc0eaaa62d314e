"""Reading and writing the raw and published tables: JSON, CSV, Parquet, JDBC and the search service."""
