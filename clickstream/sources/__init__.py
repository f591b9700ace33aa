"""Readers for stored tables and raw delimited lines, and result sinks."""
