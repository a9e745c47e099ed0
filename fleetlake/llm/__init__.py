"""Text preprocessing for language models: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. The rest of the
library does not depend on this package.
"""
