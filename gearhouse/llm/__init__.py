"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to whole tables of a source folder.  Nothing outside this subpackage uses it.

Functions that run on executors are sent there with their code, so a cluster
needs no copy of this package on its workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
