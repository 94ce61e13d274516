"""Outputs: idempotent table sinks, JDBC tables, message topics and the console."""
