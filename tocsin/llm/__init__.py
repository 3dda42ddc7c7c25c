"""Training data preparation for language models: filtering, deduplication, mixing, search and tokenization.

The rest of the library doesn't depend on this package.
"""
