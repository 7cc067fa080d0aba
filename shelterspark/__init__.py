"""Spark-native analytics for daily shelter occupancy and capacity returns.

The package turns raw worksheet rows into an append-only bronze layer, a
deduplicated and flagged silver table, location-day and system-day marts, and
the reports built on them (rankings, pressure index, risk classes and demand
scenarios).  Every operator is a ``DataFrame -> DataFrame`` function that
extends a logical plan; only the layer writers in :mod:`shelterspark.sources`
and :mod:`shelterspark.plans` trigger Spark actions.
"""

__version__ = "0.1.0"
