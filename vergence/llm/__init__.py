"""Text preprocessing for language-model training: cleaning, deduplication, mixing and encoding.

This package is standalone: nothing else in the library imports it. Its task code is pickled by
value and shipped to the executors with each job, so it only has to be installed on the driver.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
