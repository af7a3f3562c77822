"""Make functions that run in Python workers travel with the task.

Functions executed by ``mapInPandas``/``applyInPandas`` are pickled by value
for the modules registered here, so executors need no installed copy of the
package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
