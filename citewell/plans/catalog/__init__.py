"""Jobs that maintain, export and audit the catalog and the records ingested from it."""
