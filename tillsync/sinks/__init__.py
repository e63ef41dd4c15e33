"""Sinks: run-keyed state tables and delivery to the receiving service."""
