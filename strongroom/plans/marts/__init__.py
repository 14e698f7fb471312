"""Data marts: denormalized tables for dashboards and group membership history."""
