"""Operators that turn raw pages and documents into training data for language models.

Documents are rows with a bigint ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- ``doc_id`` may be null or duplicated, and each input row produces its own result;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
