from collections import Counter

from pyspark.sql import functions as F

from cadenza.llm.tables import with_facts, written


def test_frequent_keys_are_joined_like_others(spark):
    # A third of the rows share one key; the others have 3,000 keys, too many to be frequent.
    rows = written(spark.range(9000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 4500).alias("k")), "rows")
    facts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("first"))
    joined = with_facts(rows, facts, ["k"])
    assert joined.columns == ["k", "id", "first"]
    assert Counter(joined.collect()) == Counter(rows.join(facts.drop("times"), "k").collect())
    assert with_facts(rows.limit(0), facts.limit(0), ["k"]).count() == 0
