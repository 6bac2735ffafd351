"""Readers for typed tables, delimited text files and zip archives."""
