"""tripflow: incremental trip analytics on Apache Spark.

Raw trips arrive as CSV history, JSON file drops and Avro topic records. They
land in a bronze layer, are typed and enriched with pickup and dropoff zones in
silver, and are totalled per zone and hour in gold. Gold is kept correct as late
data arrives, and every change to it is published as a versioned change feed.

Modules:
    schemas     the datasets as Spark StructTypes
    session     session settings and per-run work folders
    functions   column expressions: time parsing, durations, hour buckets, Avro
    sources     readers for history, zones, dropped files, topics and tables
    operators   DataFrame -> DataFrame transforms of every layer
    plans       batch jobs that compose the operators end to end
    streaming   Structured Streaming jobs for ingest, silver, gold and changes
"""

__version__ = "0.1.0"
