"""Prepares text for training language models: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its task code is pickled by value and shipped with the job, so
executors need only the third-party packages of the `llm` extra.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
