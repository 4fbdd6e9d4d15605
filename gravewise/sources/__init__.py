"""Readers for the record tables and raw landed files, plus sinks."""
