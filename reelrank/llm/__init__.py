"""Operators that turn a crawled corpus into training data for a language model.

* Cleaning: ``html_text``, ``quality``, ``line_dedup``, ``language_model``.
* Deduplication and decontamination: ``substring_dedup``, ``jaccard_join``, ``decontamination``.
* Output: ``chat``, ``packing``, ``sharding``.
* ``queries``: entry points that run each operator on a directory of Parquet tables.

Documents are rows with an integer ``doc_id`` and a ``text`` column. A *word* is a token delimited by
ASCII whitespace. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
