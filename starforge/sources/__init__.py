"""Sources and sinks: raw extract parsing, typed CSV reads and warehouse table storage."""
