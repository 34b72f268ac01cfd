"""Operations of a text-corpus pipeline: scoring, deduplication, sharding,
mixing, tokenization, licence scans, fingerprints and vector search.

Every operator takes a DataFrame and plain parameters.  The column names
``doc_id`` and ``text`` are read; other columns are never touched, so they may
carry any name.  ``jobs`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so the executors need
# this package's libraries but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
