"""Readers for the landed source tables and for live relational sources."""
