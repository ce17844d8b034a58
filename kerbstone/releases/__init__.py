"""Resolve, parse, merge and audit CSV releases whose years overlap."""
