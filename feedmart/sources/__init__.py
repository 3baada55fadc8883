"""Data sources and sinks: landing folders, the warehouse, HTTP and JDBC."""
