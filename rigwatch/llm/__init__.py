"""Prepare a text corpus for training language models: filter, deduplicate, scan, score and mix it.

Operators take a DataFrame of documents with an integer ``doc_id``, a ``text`` column and, where
documented, ``lang`` and ``source``. Extra columns do not affect them, regardless of name. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so it ships with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
