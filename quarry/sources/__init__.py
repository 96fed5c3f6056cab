"""Readers and writers: delimited, fixed-width, JSON, ORC, text and workbook files, partition
folders, branch overlays, new-file listings, keyed document fetches and warehouse tables."""
