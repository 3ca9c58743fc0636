"""Preparation of text corpora for language-model training.

Language identification, quality scores, near-duplicate groups, document
fingerprints, benchmark decontamination, licence texts, URL filters, n-gram
language-model scores, source mixing and sharding, as operators on DataFrames.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
