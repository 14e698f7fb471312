"""Ingestion of extract files into staging."""
