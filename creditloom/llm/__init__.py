"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library imports this package.
"""
