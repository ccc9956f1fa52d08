"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as an empty string, and long texts are never truncated;
- every input row produces one output row, including duplicates and rows with a null `doc_id`;
- other columns pass through unchanged, unless overwritten by an output column of the same name;
- empty input produces an empty result.

`jobs` applies each operator to a directory of tables.
"""
