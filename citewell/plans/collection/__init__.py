"""Extract works into day files and ingest those files."""
