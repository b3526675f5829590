"""Readers, parsers and writers for tables and text feeds."""
