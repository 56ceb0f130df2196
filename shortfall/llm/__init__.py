"""Operators that prepare text corpora for training language models.

Functions sent to executors carry their own code, so executors need no copy of
this package, only its libraries (numpy, pyarrow, regex).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
