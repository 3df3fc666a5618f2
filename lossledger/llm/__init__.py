"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column (conversations have
their own schema). They follow these conventions, plus any in their own docstrings:

- Null text is treated as empty, and text is never truncated, regardless of length.
- A *document* is identified by its ``doc_id`` and text. IDs may be null or duplicated; rows that
  match on both columns are duplicates of the same document.
- Reports return ``doc_id`` and their own columns. Filters return their input columns.
  Extra input columns are never modified, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
