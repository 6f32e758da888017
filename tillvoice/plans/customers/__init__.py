"""Analyses that compare customers' survey responses with their purchases."""
