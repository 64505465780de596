"""cellwatch: battery-fleet telemetry analytics on Apache Spark.

Readings, model scores, raw telemetry messages, training exports and drive
signals are processed as DataFrame plans: status and alert queries, rollups,
data-quality profiling, degradation features, MLlib training and scoring, and
Structured Streaming jobs that keep fleet state current.
"""

__all__ = ["session"]
