"""Preparation of language-model training data: extraction, filtering, deduplication,
decontamination, formatting, token counts and packing, one module per operation."""
