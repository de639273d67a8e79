"""anemolog: wind and weather station analytics on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``. Sources load and store station tables, functions
hold column expressions, plans are end-to-end jobs over a folder of tables,
and streaming keeps tables and rollups current as readings arrive.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Send this package's code to Python workers inside pickled functions.

    Pandas UDFs and grouped maps reference helpers defined here; pickling
    the package by value means executors need no installed copy of it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
