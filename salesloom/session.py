"""Session settings for running the pipeline.

On a cluster the session comes from the cluster's own configuration; the
settings here are the ones the jobs rely on (UTC session time, adaptive
execution with skew-join splitting, Arrow for the one pandas UDF) and are
applied when the caller builds a session through ``get_session``.
"""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "salesloom",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    return spark


# Settings a job applies to the session it is given, whoever built it.
# Constraint propagation is off because the validation predicate, seen
# through the conforming projection's renames, makes the optimizer's
# inferred-constraint set grow exponentially (seconds of planning per
# query); the jobs' own filters carry every predicate they need.
# France bodies are whole files, so the Arrow batches that carry them to
# the parser are bounded by bytes, and with them the Python worker's memory.
JOB_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def prepare(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark
