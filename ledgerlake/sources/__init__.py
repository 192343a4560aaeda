"""Sources and sinks: feed tables, CSV landing, the warehouse store and JDBC."""
