"""webstrata: web-archive mining as composable Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for the archive files, WARC containers and lists.
* ``functions`` - Column expressions (dates, URLs, hashing, HTML heads).
* ``operators`` - DataFrame -> DataFrame transformations (selection,
  versions, fragments, documents, timelines, profiles, graphs, sketches).
* ``plans``     - end-to-end jobs that read an archive folder and compose
  the operators into one lazy plan.
* ``sinks``     - text-line, bulk-index and table writers.
* ``streaming`` - Structured Streaming versions of the ingest and views.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions used in Arrow UDFs are serialised with their code instead of
    by module name, so executors need only PySpark itself.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
