"""Readers and writers for the catalogue's storage layers. Paths can be any Hadoop-compatible URI."""
