"""Data sources and sinks: input tables, day files, warehouse tables and exports."""
