"""Preparing text corpora for language-model training: filtering, de-duplication, tokens, packing, sharding."""
