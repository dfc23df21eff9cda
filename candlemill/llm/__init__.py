"""Corpus preparation for language model training: filter, deduplicate, mix, pack, archive.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a separate document, even if its id is null or the row is an exact duplicate;
- when input columns are passed through, an output column replaces one with the same name;
- empty input produces empty output.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
