"""Sources: source-table files, JDBC split reads, message and file streams."""
