"""Text preprocessing for language model training: filtering, deduplication, mixing, scoring and tokenization.

The operators take a DataFrame with an integer `doc_id` and a string `text`. See README.md in this
directory for details.
"""

from pyspark import cloudpickle

import triplake

# Pickle task code by value, so executors need numpy and Arrow installed but not this library.
cloudpickle.register_pickle_by_value(triplake)
