"""Reading and writing: source tables, CSV feeds, JDBC, landing, archives and backups."""
