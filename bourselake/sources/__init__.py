"""Readers for source tables, CSV folders, download folders, archives, documents and databases."""
