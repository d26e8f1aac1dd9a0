"""Readers and stagers for raw event logs, CSV exports and catalog files."""
