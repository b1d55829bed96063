"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, null text is treated as an empty string, empty input produces empty output,
and other columns are ignored regardless of name. Nothing else in the library imports this package.
"""
