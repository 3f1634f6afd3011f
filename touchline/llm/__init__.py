"""Operators that turn a text corpus into training data for language models.

They take a DataFrame with `doc_id` and `text` and handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- A *word* is a run of characters other than space and ASCII control characters 9 to 13.
- Reporting operators return one row per input row, including duplicates, and read only their
  documented columns. Filtering operators preserve the input columns.
- A row with a null `doc_id` cannot be referenced, so it is excluded from duplicate matching.
- Empty input produces empty output.
"""
