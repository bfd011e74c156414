"""Corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Every input row is returned, including duplicates, with the operator's output columns added. Empty input produces an
  empty DataFrame with those columns.
- Other columns pass through regardless of their names and values. A column whose name matches an output column
  (case-insensitively) is overwritten.
- Null text is treated as an empty string, and text of any length is processed without truncation.
"""
