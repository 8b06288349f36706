"""Scans of JSON documents, Parquet tables, file listings and manifests, and the sinks."""
