"""Data sources and sinks: input tables, the store, a database and a download cache."""
