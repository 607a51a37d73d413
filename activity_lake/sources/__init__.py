"""Sources and sinks: raw tables, lake tables, JSON/CSV files, JDBC and the fetch API."""
