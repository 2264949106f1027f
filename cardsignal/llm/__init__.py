"""Text corpus and embedding preparation for language-model training.

Nothing else in the library depends on this subpackage. Unlike the card jobs, most of its operators
run NumPy inside tasks. That code is pickled by value, so executors need no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
