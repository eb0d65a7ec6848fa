"""Writers: files, topics, JDBC, custom per-task writers and tables."""
