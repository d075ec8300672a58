"""Readers, staged tables and sinks."""
