"""Readers: stored tables, raw CSV exports, text lines and feeds."""
