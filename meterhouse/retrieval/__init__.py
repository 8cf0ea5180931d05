"""Question answering over release notes: an embedding store, search, prompts and answers."""
