"""Scans and parsers: typed tables, raw dump lines and raw numeric lines."""
