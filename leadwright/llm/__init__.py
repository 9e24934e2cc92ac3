"""Preparation of text and embedding corpora for model training."""
