"""Spark jobs for comment archives, web-server logs and live message feeds."""

import sys

from pyspark import cloudpickle

from footfall.session import configure, get_session

__all__ = ["configure", "get_session"]

# Pickle the few executor-side helpers by value, so the package does not need to be installed
# on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
