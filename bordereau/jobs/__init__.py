"""Batch jobs that write data: exports, the mart load, extracts and incremental tables. All are safe to rerun."""
