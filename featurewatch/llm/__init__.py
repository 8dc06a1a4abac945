"""Operators that prepare a text corpus for language-model training.

Functions of this package that run on executors are sent there with the job, so
executors need numpy and pyarrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
