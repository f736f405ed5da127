"""Readers: raw tables, message topics, object listings and CSV text."""
