"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its executor-side code is pickled by value with
each job, so executors need NumPy, PyArrow, zstandard and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
