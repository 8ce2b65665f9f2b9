"""Operators that prepare training data for language models.

Document operators take a DataFrame with an integer `doc_id` and a `text` column. Unless documented
otherwise: null text is treated as empty, null or duplicate `doc_id` values are passed through, each row
is a separate document, other columns are never read, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
