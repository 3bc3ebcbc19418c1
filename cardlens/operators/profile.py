"""Table profiles: shape, schema, logical size, missing values, cardinalities, ranges.

Each per-column profile is a single aggregation over the table (one scan,
one tiny result) that is then unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COLUMNS = ["timestamp", "transaction_id"]
DISTINCT_COLUMNS = {"n_customers": "customer_id", "n_cards": "card_number", "n_vendors": "vendor",
                    "n_countries": "country", "n_cities": "city", "n_currencies": "currency"}


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_columns)`` for each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows",
                     F.lit(len(df.columns)).cast("int").alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name, data_type)`` from the tables' schemas."""
    rows = [(name, i + 1, f.name, f.dataType.simpleString())
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


def _value_bytes(c: Column, dtype: T.DataType) -> Column:
    """Logical size of one non-null value; 0 for null."""
    if isinstance(dtype, T.StringType):
        size = F.octet_length(c).cast("long")
    elif isinstance(dtype, T.StructType):
        size = F.lit(0).cast("long")
        for f in dtype.fields:
            size = size + _value_bytes(c[f.name], f.dataType)
        return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(size)
    elif isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        size = F.lit(8).cast("long")
    elif isinstance(dtype, (T.IntegerType, T.DateType, T.FloatType)):
        size = F.lit(4).cast("long")
    elif isinstance(dtype, T.ShortType):
        size = F.lit(2).cast("long")
    elif isinstance(dtype, (T.BooleanType, T.ByteType)):
        size = F.lit(1).cast("long")
    elif isinstance(dtype, T.ArrayType):
        size = F.aggregate(F.transform(c, lambda x: _value_bytes(x, dtype.elementType)),
                           F.lit(0).cast("long"), lambda a, b: a + b)
    else:
        size = F.octet_length(c.cast("string")).cast("long")
    return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(size)


def _long_profile(df: DataFrame, exprs: Sequence[Column], value: str) -> DataFrame:
    """Unpivot a one-row aggregate with one column per input column."""
    one = df.agg(*exprs)
    return one.unpivot([], list(one.columns), "column_name", value)


def column_size_profile(df: DataFrame) -> DataFrame:
    """``(column_name, n_bytes)``: summed logical size of each column's non-null values."""
    exprs = [F.coalesce(F.sum(_value_bytes(F.col(f.name), f.dataType)), F.lit(0)).cast("long").alias(f.name)
             for f in df.schema.fields]
    return _long_profile(df, exprs, "n_bytes")


def missing_values(df: DataFrame) -> DataFrame:
    """``(column_name, n_missing, pct_missing)``; NaN counts as missing in double columns."""
    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(f.name)
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(f) for f in df.schema.fields])
    long = one.unpivot(["_rows"], [f.name for f in df.schema.fields], "column_name", "n_missing")
    return long.select("column_name", F.col("n_missing").cast("long").alias("n_missing"),
                       F.try_divide(F.col("n_missing") * 100.0, F.col("_rows")).alias("pct_missing"))


def distinct_counts(df: DataFrame, columns: Mapping[str, str] = DISTINCT_COLUMNS) -> DataFrame:
    """Row count and exact non-null distinct counts, values compared as stored."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_distinct(c).alias(name) for name, c in columns.items()])


def approx_distinct_counts(df: DataFrame, columns: Mapping[str, str] = DISTINCT_COLUMNS,
                           bits: int = 14) -> DataFrame:
    """Exact row count and HyperLogLog distinct estimates, off by about ``1 / sqrt(2 ** bits)``; few values are counted exactly."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *[
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, bits)), F.lit(0)).alias(name) for name, c in columns.items()])


def time_span(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """First and last timestamp and the microseconds between them."""
    span = df.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    return span.select("first_ts", "last_ts",
                       F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts"))
                       .cast("long").alias("duration_us"))


# The order of transactions in time.
TIME_ORDER = ("timestamp", "transaction_id", "amount", "is_fraud")


def _row_order(columns: Sequence[str], descending: bool = False) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in columns]


def head_rows(df: DataFrame, n: int = 5, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """First ``n`` rows by the columns of ``order``, with a 1-based position."""
    top = df.orderBy(*_row_order(order)).limit(n)
    # At most n rows remain, so numbering them in one window is cheap.
    w = Window.orderBy(*_row_order(order))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def tail_rows(df: DataFrame, n: int = 5, order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Last ``n`` rows in the same order, still ascending, position 1 the earliest of them."""
    cols = df.columns
    bottom = df.orderBy(*_row_order(order, descending=True)).limit(n)
    w = Window.orderBy(*_row_order(order))
    return bottom.select(F.row_number().over(w).cast("int").alias("position"), *cols)
