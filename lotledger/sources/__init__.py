"""Readers and writers: capture tables, stage tables and the report file."""
