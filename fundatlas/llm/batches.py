"""Arrow batch sizing to bound memory use when sending full texts to Python workers."""

from pyspark.sql import DataFrame

from fundatlas.operators.skew import repartition_if_small

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, and repartition ``df`` across the cores if it is small.

    Spark keeps several off-heap copies of each batch, so the default size costs an executor hundreds of
    megabytes per core. The limit is a session config that is read at query execution time, so it stays set
    for the rest of the session. An explicitly configured value is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return repartition_if_small(df)
