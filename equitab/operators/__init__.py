"""Reusable DataFrame operators of the audit."""
