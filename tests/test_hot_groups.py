"""Tests that the skew-aware operators match standard window functions and joins."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    last,
    lit,
    rank,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelrank.operators.joins import lookup_join
from reelrank.operators.ordering import (
    forward_fill,
    add_global_row_number,
    rank_within_group,
    top_k_per_group,
)
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")
NUM_ROWS = 3000


@pytest.fixture
def rows(spark):
    """Build skewed data with a sparse column. One key has two thirds of the rows, most with the same rank."""
    id_hash = F.abs(xxhash64("id"))
    return spark.range(NUM_ROWS, numPartitions=5).select(
        "id",
        when(col("id") % 3 > 0, 20).otherwise(id_hash % 40).alias("key"),
        when(col("id") % 5 > 0, 3).otherwise(id_hash % 7).alias("rank"),
        when(id_hash % 701 == 0, col("id")).alias("scarce"),
    )


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_add_global_row_number(rows):
    order_by = [desc("rank"), "id"]
    numbered = add_global_row_number(rows, order_by)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    assert_same_rows(
        numbered,
        rows.withColumns({"place": row_number, "total": lit(NUM_ROWS).cast("bigint")}),
    )
    assert get_max_partition_size(numbered) < NUM_ROWS / 4


def test_rank_within_group(rows):
    key_window = Window.partitionBy("key")
    expected_columns = {
        "place": F.row_number()
        .over(key_window.orderBy(desc("rank"), "id"))
        .cast("bigint"),
        "group_rows": count("*").over(key_window),
        "rows_below": (rank().over(key_window.orderBy("rank")) - 1).cast("bigint"),
    }
    assert_same_rows(
        rank_within_group(rows, "key", "rank", ["id"]),
        rows.withColumns(expected_columns),
    )


@pytest.mark.parametrize("value", ["id", "scarce"])
def test_forward_fill(rows, value):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn(
        "carried", last(value, ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(forward_fill(rows, "key", [desc("id")], value), expected)


def test_top_k_per_group(rows):
    order_by = [desc("rank"), "id"]
    expected = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        top_k_per_group(rows, ["key"], order_by, 4), expected.filter("place <= 4")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join(spark, rows, how):
    lookup = spark.range(60).select(
        (col("id") % 30).alias("key"), col("id").alias("label")
    )
    assert_same_rows(
        lookup_join(rows, lookup, "key", "id", how), rows.join(lookup, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, rows, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    lookup = spark.range(40).toDF("key")
    assert get_max_partition_size(rows.join(lookup, "key")) > NUM_ROWS / 2
    assert get_max_partition_size(lookup_join(rows, lookup, "key", "id")) < NUM_ROWS / 8


def test_lookup_join_does_not_broadcast_fact_table_with_underestimated_size(
    spark, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    exploded = spark.range(10).withColumn("key", explode(sequence(lit(0), lit(9_999))))
    lookup_join(exploded, spark.range(10_000).toDF("key"), "key", "id").explain()
    assert "SortMergeJoin" in capsys.readouterr().out
