"""Readers and writers: the typed grid, array slabs, CSV files and upsertable tables."""
