"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents with `doc_id`
and `text` columns, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When an operator passes them through, any column it adds overwrites an
  input column of the same name.
"""
