"""Arrow and NumPy steps that run inside tasks, each on a slice, shard or window of bounded size.

They travel with the task, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
