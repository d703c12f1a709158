"""Readers and writers for the raw retail tables and the processed outputs."""
