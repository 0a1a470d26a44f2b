"""What the training-data operators share: stored intermediate tables and texts in Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.session import fresh_root

# Python functions see texts in batches of at most this many rows and bytes, so that a
# batch of very long texts still fits into a worker.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 32 << 20


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source directory, read in small Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write a table once to the cluster's shared folder and read it from there.

    Later steps then start from files that outlive any executor instead of
    computing the table again.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column) -> list[bytes]:
    """UTF-8 texts of an Arrow column; null is the empty text."""
    return [x or b"" for x in column.cast("binary").to_pylist()]


def column_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def other_columns(df: DataFrame, *own: str) -> list[str]:
    """Columns that an operator carries along: all but those it reads or makes itself."""
    mine = {name.lower() for name in own}
    return [c for c in df.columns if c.lower() not in mine]


def carried(df: DataFrame, *own: str):
    """The carried columns as one struct named ``rest``, which stays unread on its way through Python."""
    return F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in other_columns(df, *own)]).alias("rest")
