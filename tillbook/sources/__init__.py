"""Readers and writers for raw lines, source files, warehouse tables and CSV."""
