"""Operators that prepare a text corpus for training a language model.

Each takes documents as a DataFrame with ``doc_id`` and ``text``; :mod:`shutterlake.llm.corpus` documents how they
handle edge-case rows. :mod:`shutterlake.llm.jobs` runs each operator over the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
