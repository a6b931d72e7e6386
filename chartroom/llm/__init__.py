"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators take a DataFrame of documents
with ``doc_id`` and ``text`` columns and handle edge cases consistently:

* Null text is treated as an empty string, and long text is never truncated.
* Nulls in other columns are treated as ordinary values. IDs may be null or duplicated.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored or passed through. A column with the same name as an output column
  is overwritten; no other names are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
