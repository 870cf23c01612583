"""Data sources and sinks: inputs, parsers, warehouse tables and scratch storage."""
