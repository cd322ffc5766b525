"""Comparable environmental, social and governance scores from indicator panels, on Spark."""

import sys

from pyspark import cloudpickle

from panelscore.config import ScoringConfig
from panelscore.session import build_session

# Pickle the few functions that run inside tasks by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ScoringConfig", "build_session"]
