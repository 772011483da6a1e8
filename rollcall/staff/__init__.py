"""Employee history, entity resolution and fuzzy matching of mistyped employee numbers."""
