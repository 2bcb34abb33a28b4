"""Readers and writers: text folders, CSV files and catalog tables."""
