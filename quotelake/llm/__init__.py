"""Jobs that prepare text corpora for training language models.

Language labels, URL and toxicity filters, quality scores, near-duplicate
removal, benchmark decontamination, source mixing and sharding.  Functions
that run on Python workers are shipped by value, so executors need only
PySpark, numpy, pyarrow and pandas (and zstandard for the quality score).
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
