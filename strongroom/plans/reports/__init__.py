"""Conversion and activity reports."""
