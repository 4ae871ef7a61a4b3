"""Readers, writers and shared storage for job outputs."""
