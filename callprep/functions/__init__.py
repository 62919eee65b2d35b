"""Column functions: Python-compatible string handling and JSON values."""
