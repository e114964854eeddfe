"""Reading sources and writing targets: files, catalog tables and JDBC."""
