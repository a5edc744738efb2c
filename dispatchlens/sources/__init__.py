"""Readers and writers: tables, delivered CSV lines, landing zones, messages."""
