"""Incremental jobs that apply newly fetched documents to existing tables without a full rebuild."""
