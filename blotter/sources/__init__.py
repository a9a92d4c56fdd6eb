"""Raw inputs, the typed incident view, storage layout, sinks and the Parquet ingest."""
