"""Readers and writers for tables, CSV directories and scratch space on any Hadoop-compatible file system."""
