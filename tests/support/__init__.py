"""Test helpers for building small extracts and comparing results with DuckDB."""
