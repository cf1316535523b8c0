"""Data sources and sinks: tables, landing zone files, scratch space and JDBC."""
