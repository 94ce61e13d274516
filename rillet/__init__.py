"""rillet: composable PySpark operators and jobs for event streams and tables.

Batch-scoped aggregates, joins and merges, running totals, timed windows,
text cleanup, payload parsing and message enrichment, written once as
DataFrame functions that run on static tables and under Structured
Streaming alike.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs,
# grouped maps, state functions) are shipped with the task by value, so
# executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
