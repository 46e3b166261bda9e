"""Sources and sinks: landed lines, delimited text files, positional scans and tables."""
