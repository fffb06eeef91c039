"""Ship the helpers that run in Python workers to the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's or package's functions by value with the tasks that use them.

    Executors then do not need this library installed, regardless of how the session was created.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
