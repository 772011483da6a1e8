"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. `python -m rollcall.llm --help` lists its jobs.
"""
