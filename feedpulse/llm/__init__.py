"""Preparation of large text corpora for language-model training: language labels,
deduplication at the level of lines, passages, documents and vectors, archives,
tokenization, scoring and packing."""
