"""Batch jobs that write to a warehouse: setup, imports, backfills and exports."""
