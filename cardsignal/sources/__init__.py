"""Readers for input tables and storage for job outputs."""
