"""Operations that prepare text documents for training language models.

Functions of this package travel to Spark's Python workers by value, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
