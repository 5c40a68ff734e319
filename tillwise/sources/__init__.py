"""Readers for the shop's tables and for uploaded catalog files."""
