"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with the columns `doc_id` and `text`. These rules
apply to all operators, and each operator's docstring explains how they affect its output:

- Null text is treated as an empty string, and text is never truncated.
- A null `doc_id` is preserved. When ids are used to break ties, nulls sort last.
- Reports have one row per input row. Rows with the same id and text are *duplicate rows*; rows
  that only share an id are different documents.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
