"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns and ignore all others unless documented otherwise.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
