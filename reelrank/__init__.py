"""Collaborative filtering for a film rating service, on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from reelrank.errors import (
    BadInputError,
    ModelLoadError,
    PathExistsError,
    ReelrankError,
)
from reelrank.model import FactorModel

__all__ = [
    "BadInputError",
    "FactorModel",
    "ModelLoadError",
    "PathExistsError",
    "ReelrankError",
]

# Pickle the few functions that run inside tasks by value, so executors need numpy and
# pyarrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
