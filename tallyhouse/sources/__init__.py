"""Readers and writers for input tables, keyed JSON logs, stored tables and databases."""
