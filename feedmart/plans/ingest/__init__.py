"""Ingest feed responses into the raw table: fetch, decode, clean, validate and load."""
