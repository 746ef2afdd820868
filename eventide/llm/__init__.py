"""Operators for preparing language-model training data: cleaning, de-duplication, scanning,
archiving, extraction, mixing and packing of text corpora."""
