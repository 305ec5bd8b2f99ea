"""Text preprocessing for LLM training: cleaning, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` (long) and ``text``. They select their required columns
first, so extra input columns never cause name collisions.

The code is pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
