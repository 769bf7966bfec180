"""Readers for unpacked deliveries, archives and standalone text files."""
