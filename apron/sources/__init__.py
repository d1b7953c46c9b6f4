"""Data sources and sinks: source extracts, warehouse tables and the CSV export."""
