"""Operators that turn a corpus into training data for language models.

Cleaning: `quality`, `line_dedup`, `near_dedup`, `substring_dedup`. Tokenization: `byte_bpe`, `token_counts`, `packing`.
Layout: `sharding`, `chat`. Search: `neighbours`. `queries` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
