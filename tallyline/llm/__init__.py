"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents with the columns `doc_id` (bigint) and `text`. Unless its
docstring says otherwise, it handles edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Rows are processed independently, so duplicate rows and ids produce duplicate results and null ids stay null.
- Empty input produces an empty DataFrame with the usual schema.
- Extra columns are ignored, regardless of name. Operators that return the documents pass them through unchanged.
"""
