"""Operators that prepare a text corpus for training language models.

They share these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- IDs may be duplicated or null. Rows are identified by the combination of ID and text, and duplicate rows
  are preserved in the output unless an operator documents otherwise.
- An operator reads only the columns it specifies. If it returns its input columns, a result column
  overwrites any input column with the same name and all others pass through.
"""
