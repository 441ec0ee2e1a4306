"""The catalog load pipeline: ingest source files, stage them and publish the data model."""
