"""Sources and sinks: table folders, landing logs, JSON array files, JDBC."""
