"""Operators for preparing language-model training data: deduplication, filters, token counts, mixing and search."""
