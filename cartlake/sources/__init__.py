"""Readers and writers: raw tables, the landing area, layer tables, the catalog and scratch space."""
