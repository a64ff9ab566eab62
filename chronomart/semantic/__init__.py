"""Semantic layer for querying metrics by dimension without writing joins."""
