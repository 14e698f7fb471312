"""Readers and writers for extract files, staging, warehouse tables and scratch space."""
