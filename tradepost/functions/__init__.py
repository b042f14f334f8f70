"""Column helpers and distributed ranking used across the queries."""
