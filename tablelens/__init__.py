"""tablelens: profile, clean, analyse and chart one large table with Spark.

Functions of this package used inside Arrow UDFs are shipped to the Python
workers by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
