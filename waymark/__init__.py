"""waymark: Spark-native analytics for a location-based exploration game.

The package turns raw device events, GPS fixes and experiment data into curated
tables, session and daily player metrics, fraud alerts (batch and streaming),
map-tile exploration records, experiment assignments and dashboard reports.

Layout:
  functions/  Column-expression helpers (geodesy, tiles, time, hashing, JSON)
  sources/    Readers for the raw tables, JSON envelopes and the record stream
  operators/  DataFrame -> DataFrame building blocks, one per computation
  plans/      Jobs over a folder of tables: each takes (spark, tables_dir)
  streaming/  Structured Streaming jobs with keyed state
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python workers run this package's functions even where it is not
    installed on executors: cloudpickle then serialises them by value."""
    import sys
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
