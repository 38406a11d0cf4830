"""Readers and writers for the feeds, staged tables and outputs."""
