"""sensorq: a Spark-native data-quality engine for solar/weather station readings.

Readings arrive as wide rows, one per station and 15-minute slot. The package
normalizes their labels into event times, routes out-of-range and incomplete
rows to side tables, raises alerts from them, fills gaps with a three-tier rule
and publishes consolidated tables. Every operator is a function from DataFrame
to DataFrame built on Spark SQL built-ins, so the same code serves batch jobs
and Structured Streaming queries, for one station or a whole fleet.
"""

from sensorq.schema import MEASURES, DOUBLE_MEASURES, TEXT_MEASURES

__all__ = ["MEASURES", "DOUBLE_MEASURES", "TEXT_MEASURES"]
