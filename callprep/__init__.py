"""Spark-native preparation of function-calling training data.

Raw records of many shapes are normalized into ``query``, ``tools`` and
``gold_call`` columns, labelled by the tool their gold call invokes, split
into an exact-size test set stratified by tool and a train pool, and cut into
nested training subsets.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with its tasks, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
