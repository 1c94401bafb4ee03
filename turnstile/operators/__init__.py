"""Reusable DataFrame operators: numbering, validation, maintenance, referential actions."""
