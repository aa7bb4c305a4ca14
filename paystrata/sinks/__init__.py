"""Sinks for files, tables and topics. They never overwrite or delete existing data."""
