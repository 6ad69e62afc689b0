"""Text preprocessing for language model training: filtering, deduplication, scanning, tokenization and archives.

A document table has ``doc_id`` and ``text`` columns. Unless documented otherwise, operators follow these rules:

- Each input row is returned once, with its original columns plus the operator's output columns. Output columns
  overwrite input columns of the same name. Empty input produces an empty result.
- Texts are processed in full. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Ids may be null or duplicated, and identical rows get identical results.
- Offsets are zero-based code point positions, and a span's ``end`` is exclusive.

Nothing else in the library depends on this package.
"""
