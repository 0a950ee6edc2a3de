"""Sources and sinks: input tables, ODS topics, keyed logs, versioned lake tables, JDBC."""
