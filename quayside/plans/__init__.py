"""The library's tables, defined as lazy DataFrame transformations. ``jobs`` writes them to storage."""
