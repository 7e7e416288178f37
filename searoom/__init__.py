"""Vessel tracks and close encounters from AIS position reports, on Apache Spark."""

import sys

from pyspark import cloudpickle

from searoom.settings import Circle, CleaningRules, ProximityRules

__all__ = ["Circle", "CleaningRules", "ProximityRules"]

# Pickle the Python UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
