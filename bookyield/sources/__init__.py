"""Readers for input tables and directories, and parsers for the documents they contain."""
