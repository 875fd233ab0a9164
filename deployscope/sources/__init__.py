"""Sources and sinks: table scans, CSV exchange and the raw store."""
