"""Corpus preparation for language model training: cleaning, deduplication, mixing, tokenization and packing.

Every operator takes a DataFrame with an integer `doc_id` column and a `text` column, and follows these rules:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- IDs may be null or duplicated. When selecting the smallest ID, nulls sort last.
- An operator reads only the columns it names, so other columns cannot collide with its internal ones. Functions
  that return documents, rather than statistics, pass all other columns through unchanged.
- Empty input produces an empty result with the usual schema.

Intermediate results are written to `spark.checkpoint.dir`, so they survive executor loss.
"""
