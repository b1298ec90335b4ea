"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Quality scoring and token export are row-wise, so they preserve duplicate rows and rows with a null id. All
  other operators return one row per id: see :func:`emptychair.llm.corpus.Corpus.of`.
"""
