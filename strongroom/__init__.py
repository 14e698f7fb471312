"""A Data Vault warehouse for a messenger service, built on PySpark."""

__version__ = "0.1.0"
