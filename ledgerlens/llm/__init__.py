"""Preparation of text for language-model training: extraction, filtering, de-duplication, packing and chat formatting."""
