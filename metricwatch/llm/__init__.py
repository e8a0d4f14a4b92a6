"""Operators that prepare text corpora for language-model training."""

from pyspark import cloudpickle

import metricwatch

# Functions travel to the executors with the job, so these need no copy of the package.
cloudpickle.register_pickle_by_value(metricwatch)
