"""Readers and writers: raw tables, file listings, schemas and the lake."""
