"""Schema definitions for the source extracts, staging tables and Data Vault."""
