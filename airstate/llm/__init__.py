"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns): quality rules, language identification, byte-level BPE,
exact, near and substring deduplication, licence scans, toxicity and quality
classifiers, and sequence packing. ``jobs`` applies them to a folder of
tables.

Operators pick the columns they need by name and ignore all others, so extra
columns never clash with their own. A null text counts as an empty one. A row
without an id still gets its result row, and repeated rows get equal results.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so workers need
# not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
