"""Readers and writers for input tables, the message log, saved API responses, stored tables and databases."""
