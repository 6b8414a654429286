"""Readers and writers for table folders, the store, landed files and exchange formats."""
