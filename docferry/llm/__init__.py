"""Operators that prepare text for training language models.

Each module holds one operator: a function over DataFrames with its own
general interface.  ``queries`` applies them to the ``documents`` and
``pages`` tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the Python workers inside the task, so
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
