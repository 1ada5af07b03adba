"""Operators that prepare text for training language models.

This package is independent of the fleet jobs: nothing else in the library imports it.

Unless documented otherwise, each operator takes *documents*, which are rows with an integer
``doc_id`` and a string ``text``, and follows these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, and empty input produces an empty result.
* Other columns are passed through. An input column with the same name as an output column is overwritten.
* Rows with the same ID and text are treated as one document and all receive the same result.
* Where order matters, documents are sorted by ID, nulls last, with ties broken by text hash.
"""
