"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames, and its module ends with the query that applies it to a
data folder. See ``corpus`` for how the operators handle nulls and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
