"""Readers and writers for tables, directories, archives, CSV and incrementally updated stores."""
