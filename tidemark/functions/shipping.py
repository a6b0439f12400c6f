"""Make Python functions that run on executors independent of how the package is installed."""

from __future__ import annotations

import types

from pyspark import cloudpickle


def ship_by_value(module: types.ModuleType) -> None:
    """Serialize functions of ``module`` by value when Spark sends them to Python workers.

    Executors then need pandas and pyarrow but not this package on their
    path, so a job works whether or not the package was shipped with
    ``--py-files``.
    """
    cloudpickle.register_pickle_by_value(module)
