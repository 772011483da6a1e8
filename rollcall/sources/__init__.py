"""Table sources and sinks: input directories, uploads, published directories and databases."""
