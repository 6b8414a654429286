"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenisation and packing.

Nothing else in galecast depends on this subpackage.
"""
