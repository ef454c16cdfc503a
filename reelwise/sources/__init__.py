"""Data sources and sinks: tables, raw files, versioned results and the SQL catalog."""
