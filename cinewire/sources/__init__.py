"""Readers for the input tables and landed files."""
