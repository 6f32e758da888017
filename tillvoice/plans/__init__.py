"""Batch jobs. Each module contains DataFrame transformations and their input queries."""
