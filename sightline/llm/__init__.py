"""Corpus preparation for language model training: filtering, deduplication, scanning, encoding and sharding.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and handles edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 bytes are treated as replacement characters.
* Text is never truncated. Task memory scales with the longest text, not with the total input size.
* Rows with the same id and text get the same result, each in its own output row.
* Rows with a null id are processed normally. When selecting by smallest id, nulls sort last.
* Other columns are ignored regardless of name. Filtering and sharding pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
