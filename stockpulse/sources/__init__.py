"""Sources and sinks: declared schemas, checked loading, JDBC snapshots, JSON outputs."""
