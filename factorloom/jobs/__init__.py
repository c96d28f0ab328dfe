"""Batch jobs that combine operators with validation, warnings and persisted outputs.

Each job takes an `output` path and writes only to named subdirectories of it.
"""
