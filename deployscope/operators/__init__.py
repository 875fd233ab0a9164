"""Reusable DataFrame operators: latest-row selection, staging, derivation, quality."""
