"""Readers for the raw feeds: CSV exports, gzip CSV objects, databases, JSON payloads and web pages."""
