"""Helpers for building input and comparing results."""
