"""LLM training data preparation: filter, deduplicate, redact, tokenize and pack a text corpus."""
