"""Operators that prepare a corpus for training language models: scoring, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer ``vec_id``
and an ``embedding``. Extra columns may have any name. An operator either ignores them or, where
documented, passes them through, overwriting only those whose names collide with its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
