"""Prepare text corpora for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and ignore other
columns. Null text is treated as empty. Operators that compare or aggregate documents need a unique
key, so they drop rows with a null ID and deduplicate by ID, keeping the text that sorts last.
Row-level operators return a result for every row, regardless of its ID.
"""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
