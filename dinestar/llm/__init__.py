"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`.queries` applies them
to the tables ``documents``, ``pages``, ``conversations`` and ``embeddings``.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Executors need not have the library installed: functions travel with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
