"""Corpus preparation for language-model training: cleaning, scoring, mixing and packing.

Nothing else in the library depends on this package. Its operators read only their documented
columns and ignore or pass through all others, regardless of name.
"""
