"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions:

- A word is a sequence of characters other than space, tab and the ASCII line and page breaks.
- Null text is treated as empty, and long texts are never truncated.
- Where order matters, documents are sorted by ascending id, nulls last.
- Duplicate rows get identical results. Rows with the same id but different text are evaluated separately.
- Other columns pass through unchanged, whatever their names, unless an output column of the same name replaces them.
- An empty DataFrame produces an empty result with the usual schema.
"""
