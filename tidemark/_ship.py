"""Ship worker-side code by value.

Functions that run inside Python workers (writers, mapInPandas bodies, state
functions) are pickled together with their module's code, so executors need
not have this package installed.
"""

from __future__ import annotations

import sys


def by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
