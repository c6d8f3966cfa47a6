"""Sources and sinks: table readers, typed CSV ingestion, table writers, catalog."""
