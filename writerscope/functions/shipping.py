"""Ship helper code to Python workers with each task.

Functions that run inside pandas UDFs or ``mapInPandas`` are pickled by
value from the modules registered here, so executors need PySpark, NumPy
and pandas but not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
