"""Readers and writers for external data: databases, log exports, CSV and the landing folder."""
