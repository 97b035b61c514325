"""Text preparation for language model training: filter, deduplicate, mix, count and pack.

Nothing else in the library depends on this package. Code that runs inside tasks is pickled by
value, so the package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
