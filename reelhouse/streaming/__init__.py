"""Streaming jobs: incremental ingestion of dump files and staging of lake files."""
