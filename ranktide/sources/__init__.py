"""Data sources and sinks: landed responses, the CSV archive, tables and databases."""
