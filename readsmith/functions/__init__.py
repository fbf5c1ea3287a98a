"""Column builders: per-row logic expressed as built-in Spark expressions."""

import sys


def ship_with_udfs(module_name: str) -> None:
    """Serialise a module's Python helpers by value inside the UDFs that use them.

    Executors then need only PySpark, NumPy and pandas, not this package on their path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
