"""Row numbers of a range-partitioned sort against the window function they replace."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.plans.ranking import spread_row_number


def _window_numbers(df, group, order):
    return df.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))


def test_matches_window_on_a_hot_group(spark):
    # Group 1 holds most rows so it spans many range partitions; group NULL and a
    # one-row group are the odd cases; scores repeat, item ids break the ties.
    rows = [(1, i % 7, i) for i in range(3000)] + [(2, 5, 1), (None, 1, 2), (None, 1, 1), (3, None, 4)]
    df = spark.createDataFrame(rows, "g int, score int, item int").repartition(13)
    order = [F.desc_nulls_last("score"), F.asc("item")]
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = spread_row_number(df, ["g"], order, "n")
        assert got.columns == ["g", "score", "item", "n"]
        got_rows = sorted(got.collect(), key=lambda r: (str(r["g"]), r["item"]))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = sorted(_window_numbers(df, ["g"], order).collect(), key=lambda r: (str(r["g"]), r["item"]))
    assert got_rows == want


def test_numbers_are_dense_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("item"))
    got = spread_row_number(df, ["g"], [F.asc("item")], "n")
    stats = got.groupBy("g").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("n").alias("c"))
    for r in stats.collect():
        assert (r["lo"], r["hi"]) == (1, r["c"])
