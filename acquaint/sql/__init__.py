"""Run user-supplied SQL queries and scripts against the tables in a data directory."""
