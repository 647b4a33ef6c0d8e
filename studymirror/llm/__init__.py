"""Operators that turn a crawl into training data for language models.

All operators follow these conventions:

- They accept any DataFrame and the names of the input columns. Operators that add columns preserve
  existing ones, except that an output column replaces a column of the same name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Every input row gets its own result, including duplicate rows and rows with a null id. Empty
  input produces empty output.
- Texts are processed in full, and results do not depend on how the input is partitioned.
"""
