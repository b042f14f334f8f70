"""Table schemas, loading and publishing snapshots, CSV/JDBC/SQL access."""
