"""Daily market and sentiment series on Spark.

Landed service responses, downloaded bars, spot quotes and exported CSV text go in;
typed daily series, aligned panels, cross-market premiums, data-quality reports and
dashboard datasets come out. Every step is a DataFrame transformation, so the same
code runs on a laptop session and on a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
