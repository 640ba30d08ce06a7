"""Text corpus preparation for language models: filtering, deduplication, scoring, mixing and packing.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. Added columns overwrite input columns
of the same name, and all other columns are preserved. ``queries`` applies the operators to the source tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
