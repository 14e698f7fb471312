"""Storage layouts for large tables: tiered date partitions and sorted hash segments."""
