"""Ship Python task functions by value.

Functions given to ``mapInPandas`` or ``applyInPandasWithState`` are pickled
by reference to their module when that module is importable on the driver,
which fails on executors where this package is not installed.  Registering a
module here makes its functions travel by value with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
