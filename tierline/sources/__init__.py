"""Sources and sinks: declared raw schemas, validated reads and table publishing."""
