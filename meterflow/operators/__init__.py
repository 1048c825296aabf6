"""Reusable DataFrame operators shared by the named queries."""
