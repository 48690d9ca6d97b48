"""tallyspark: stock ledgers and multiple-choice assessments as Spark DataFrame jobs.

The library has two halves that share one layout:

* inventory: a product catalogue, a stock ledger that refuses overselling,
  catalogue import and maintenance, and the reports a stock keeper reads;
* assessment: question-bank preparation and the grading of many timed exam
  attempts from their event logs.

Packages:

``functions``   column expressions shared by many operators (trimming, bands, clocks)
``sources``     typed table readers and writers, CSV readers, atomic publishing
``operators``   skew-safe building blocks Spark lacks (ordered stock fold, id allocation)
``plans``       DataFrame-in, DataFrame-out operators for the two domains
``streaming``   Structured Streaming versions of the ledger and of attempt scoring
``jobs``        one function per named job, taking ``(spark, folder)``
"""

import sys

from pyspark import cloudpickle

# Spark's Python workers need not have this package on their path (a job often
# ships only its driver code), so functions that run inside tasks are sent
# with their code instead of as a reference to this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
