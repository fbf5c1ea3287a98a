"""Preparation of text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame:
``quality``, ``simhash``, ``decontaminate``, ``packing``, ``token_counts``,
``token_files``, ``url_filter``, ``html_text``, ``top_k`` and ``sharding``.
``queries`` applies them to a folder of tables.  Python code that runs inside
Spark tasks travels with the job, so executors need only its dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
