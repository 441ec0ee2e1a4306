"""Incremental processing of records that arrive after the export, without a full rebuild."""
