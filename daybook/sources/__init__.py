"""Sources and sinks: raw tables, the change feed, the app log, storage and export."""
