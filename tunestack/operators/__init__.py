"""Generic DataFrame operators: filters, dedup and top-1, matching, ordered scans, loads."""
