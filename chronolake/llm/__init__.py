"""Jobs that prepare text and embeddings for training language models.

Nothing else in the library imports this package. Every module offers an
operator with an interface of its own; ``queries`` applies them to whole tables.

Code that runs in tasks is sent along with them, so executors need numpy and
pyarrow, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
