"""wattline: Spark-native processing for three-phase smart-meter telemetry.

The package turns raw device messages, the parsed reading stream and logger
CSV files into typed time-series tables, joins readings to transformer data,
derives load, energy, unbalance and loading, keeps a deduplicated serving
table through idempotent loads, repairs and replays, and evaluates windowed
alarms. Every operator is a DataFrame -> DataFrame or Column -> Column
function, so batch jobs and Structured Streaming jobs share them.

Layout:
    functions/  Column-level helpers (numbers, time zones, serials, hashes)
    operators/  DataFrame transforms (payload decoding, formats, metrics, ...)
    sources/    Table readers and writers (lake, registry, sinks)
    plans/      Whole jobs over named tables in a folder
    streaming/  Structured Streaming jobs built on the same plans
"""

__all__ = ["columns", "session"]
