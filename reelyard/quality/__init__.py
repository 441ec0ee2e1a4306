"""Data quality checks, diagnostics and repairs for incoming batches."""
