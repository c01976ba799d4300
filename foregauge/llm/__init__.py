"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

The operators take DataFrames with ``doc_id`` and ``text`` columns and follow two conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- Operators that evaluate each text independently return one row per input row, regardless of id.
  Operators that need unique documents drop rows with a null id and deduplicate by id, keeping the
  lexicographically greatest text.

Other columns may have any name. Operators either ignore them or pass them through unchanged.
"""
