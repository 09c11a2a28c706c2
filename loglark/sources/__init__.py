"""Readers and writers: landing tables, raw text directories, the warehouse
table, and CSV / TSV exports."""
