"""Demand and supply of a ride-hailing service, computed from its raw event feeds on Spark."""

import sys

from pyspark import cloudpickle

from hailgrid.options import EventRules, Feed, JobOptions, Pacing, Stores
from hailgrid.session import build_session, configure

__all__ = [
    "EventRules",
    "Feed",
    "JobOptions",
    "Pacing",
    "Stores",
    "build_session",
    "configure",
]

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
