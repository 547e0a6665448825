"""Readers for landed tables and files, always with explicit schemas."""
