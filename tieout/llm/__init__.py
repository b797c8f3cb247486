"""Text corpus preprocessing for language-model training.

This subpackage is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
