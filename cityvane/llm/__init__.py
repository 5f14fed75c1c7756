"""Operators that turn a crawl into training data: filtering, deduplication, search and mixing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- each input row, including duplicates, produces one output row, and empty input produces empty output;
- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` sorts last;
- extra columns are passed through, but a result column overwrites an input column with the same name.
"""
