"""Generic DataFrame operators: deduplication, surrogate keys, upserts, change logs, access."""
