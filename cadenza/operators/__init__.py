"""Distributed operators over interaction cells, factor tables and points."""
