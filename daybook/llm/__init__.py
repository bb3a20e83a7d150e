"""Text preprocessing operators for language model training.

Spark handles partitioning and shuffling, while NumPy processes bounded batches within each task.

Row-wise operators return one row per input row with columns added, replacing existing columns of
the same name. Cross-row operators treat each ID as a single item: see `ids.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need numpy and pyarrow installed, but not daybook.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
