"""Operators that turn a raw text corpus into training data for language models.

They take a table of documents with an integer ``doc_id`` and a string ``text``, and handle
edge cases consistently:

- Every row is a document. Ids may be null or duplicated; null ids sort last.
- Null text is treated as empty. Texts are read in full, regardless of length.
- An empty table produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and pass the rest
  through. Operators that return a new table ignore extra input columns.
"""
