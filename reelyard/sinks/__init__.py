"""Writers for the Parquet warehouse, extracted files and SQL databases."""
