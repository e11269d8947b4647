"""stridelake: gait analytics for wearable gyroscope streams on Apache Spark.

Layers:
  sources    declared-schema readers and writers for the tables and streams
  functions  column expressions (period keys, exact rounding, ids, identity rules)
  operators  DataFrame -> DataFrame building blocks (rollups, cohorts, signal, anomaly, ...)
  plans      end-to-end jobs that read the tables under a base folder and compose operators
  streaming  Structured Streaming forms of the ingest, windowing and monitoring jobs
"""

__version__ = "0.1.0"
