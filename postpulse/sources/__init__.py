"""Schemas aside, everything that reads or writes tables: readers, the posts store, trend snapshots, the keyword log, documents and generated posts."""
