"""Sources and sinks: tables, CSV, files on shared storage and the network."""
