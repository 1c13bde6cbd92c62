"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` holds the jobs over
a folder of tables.  Nothing outside this subpackage imports it.

Python functions of this subpackage travel to the executors with each job,
so the executors need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
