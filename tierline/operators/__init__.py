"""Reusable DataFrame operators: quality rules, deduplication, ranking,
versioned change tables, guarded writes, file layout and approximate counts."""
