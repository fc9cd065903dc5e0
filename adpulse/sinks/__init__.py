"""Report sinks: CSV files and the JSON summary document."""
