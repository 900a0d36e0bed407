"""Prepare text corpora for training language models: filter, deduplicate, scan, tokenize and pack.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Extra columns are never read, so their names and values cannot affect the result.
- Empty input produces an empty result with the usual schema.
- Ids should be non-null and unique. Each operator documents how it handles null or duplicate ids.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
