"""Daily snapshots of work counts in the catalog."""
