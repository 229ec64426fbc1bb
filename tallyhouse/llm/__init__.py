"""Operators that turn crawled pages and raw documents into training data for language models.

Document tables have a BIGINT ``doc_id`` and a ``text`` column. Null text is treated as empty, and
text is always processed in full. Columns added by an operator replace same-named input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
