"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.session import shuffles_freed


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output completely."""
    out = df.repartition(partitions) if partitions else df
    with shuffles_freed(df.sparkSession):
        out.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
