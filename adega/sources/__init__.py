"""Sources and sinks: stored tables, CSV landing, JDBC, catalog layers, generator."""
