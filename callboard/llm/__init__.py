"""Operators that prepare text for training language models.

Python functions of this package travel with the job, so executors need the
libraries it uses, but no copy of the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
