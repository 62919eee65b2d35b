"""Operators that turn a document corpus into language-model training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its tasks, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
