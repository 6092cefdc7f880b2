"""Preparing text corpora for language-model training: de-duplication, filtering, mixing,
extraction, privacy scans, tokenisation and vector search, each as one distributed job.

Functions that run inside tasks travel to the executors with the job, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
