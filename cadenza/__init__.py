"""cadenza: a Spark-native engine for learning from listener–song play data.

It turns raw play counts into confidence-weighted interaction cells, splits them
reproducibly, factorizes them with truncated SVD and implicit or explicit
alternating least squares, fits linear regressions by gradient descent, and
scores and evaluates the results. Every operator takes and returns Spark
DataFrames; the driver keeps only loop control and fixed-size summaries
(K × K Gram matrices, a handful of scalars).
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (Arrow batch functions) are pickled by
# value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
