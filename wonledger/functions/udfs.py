"""Shipping this package's Python helpers to executors with the UDFs.

Python UDFs are pickled on the driver and unpickled in executor workers.
When the package is not installed on the executors (a plain notebook or
``spark-submit`` without ``--py-files``), pickling the package's functions by
value lets the workers run them anyway.
"""

from __future__ import annotations

import sys

_done = False


def ship_package_with_udfs() -> None:
    global _done
    if _done:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    _done = True
