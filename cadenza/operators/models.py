"""Learned and scored views of buyers: churn risk, next-year spend, segments, recommendations.

Features are computed with Spark aggregations as of a cutoff time, so a
model never sees the period it predicts.  Models are Spark ML estimators
trained on the cluster; each trained model and its held-out metrics are
saved under a folder the caller names (normally in the shared work
folder), so scoring can be repeated without training again.

The held-out buyers are those whose ``customer_id`` is a multiple of
:data:`HOLDOUT_MODULUS`; every buyer is scored.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import line_amount, money, months_before
from cadenza.plans.facts import dealt, distinct_lines, invoice_tasks
from cadenza.plans.ranking import spread_row_number
from cadenza.plans.workspace import cut_lineage
from cadenza.sources.tables import Store

HOLDOUT_MODULUS = 5

#: Ranks per block when a buyer's candidate ranks are expanded (track_recommendations).
RANK_BLOCK = 16
#: Candidates to rank for each line, roughly; they are dealt to so many times the tasks of the lines.
CANDIDATES_PER_LINE = 3
#: Copies of a genre's popular tracks that its buyers are dealt to.
GENRE_SPREAD = 32

#: Feature columns of :func:`buyer_features`.
FEATURES = [
    "invoices", "spend", "recency_days", "tenure_days", "invoices_90d", "invoices_180d", "invoices_365d",
    "spend_180d", "spend_365d", "avg_order_value", "lines", "units", "line_revenue",
]


def _held_out() -> Column:
    return F.col("customer_id") % HOLDOUT_MODULUS == 0


def buyer_features(t: Store, cutoff: Column) -> DataFrame:
    """Per buyer with an invoice on or before ``cutoff``: purchase-history features as of then.

    Only invoices and lines dated on or before the cutoff are used.
    Columns: customer_id and :data:`FEATURES` (all DOUBLE).
    """
    inv = t.invoice.where(F.col("invoice_date") <= cutoff).select(
        "invoice_id", "customer_id", "invoice_date", F.coalesce("total", F.lit(0)).cast("double").alias("total")
    )
    age = F.datediff(F.to_date(cutoff), F.to_date("invoice_date"))
    per_buyer = inv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("spend"),
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count_if(age < 90).alias("invoices_90d"),
        F.count_if(age < 180).alias("invoices_180d"),
        F.count_if(age < 365).alias("invoices_365d"),
        F.sum(F.when(age < 180, F.col("total")).otherwise(0.0)).alias("spend_180d"),
        F.sum(F.when(age < 365, F.col("total")).otherwise(0.0)).alias("spend_365d"),
    )
    baskets = distinct_lines(t).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount()).alias("amount"),
    )
    per_lines = baskets.join(inv.select("invoice_id", "customer_id"), "invoice_id").groupBy("customer_id").agg(
        F.sum("items").alias("lines"),
        F.sum("units").alias("units"),
        F.sum(F.coalesce("amount", F.lit(0))).alias("line_revenue"),
    )
    feats = per_buyer.join(per_lines, "customer_id", "left").withColumn(
        "avg_order_value", F.col("spend") / F.col("invoices")
    )
    return feats.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def _log_features(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in FEATURES})


def _save_metrics(df: DataFrame, path: str, **metrics: float) -> None:
    spark = df.sparkSession
    row = spark.range(1).select(*[F.lit(float(v)).alias(k) for k, v in metrics.items()])
    row.write.mode("overwrite").parquet(path)


def churn_prediction(t: Store, model_dir: str, months: int = 6) -> DataFrame:
    """Probability that a buyer stops buying, learned from history up to R - ``months`` months.

    R is the latest invoice time.  A buyer with an invoice on or before the
    cutoff C churned when it has no invoice after C.  A logistic regression
    on log-scaled recency, frequency and spend features is trained on the
    buyers outside the hold-out, saved to ``model_dir/model``, and its
    held-out area under the ROC curve is written to ``model_dir/metrics``.
    Columns: customer_id, churn_probability, churned.
    """
    latest = t.invoice.agg(F.max("invoice_date")).scalar()
    cutoff = months_before(latest, months)
    later = t.invoice.where(F.col("invoice_date") > cutoff).select("customer_id").distinct().withColumn("back", F.lit(1))
    # Fitting, scoring and evaluation all read the features: compute them once.
    data = cut_lineage(
        _log_features(buyer_features(t, cutoff))
        .join(later, "customer_id", "left")
        .withColumn("churned", F.when(F.col("back").isNull(), 1).otherwise(0))
        .drop("back")
    )
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.001),
    ])
    model = stages.fit(data.where(~_held_out()))
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(data).select(
        "customer_id",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.col("churned").cast("int").alias("churned"),
        "rawPrediction",
    )
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(
        scored.where(_held_out()).withColumn("churned", F.col("churned").cast("double"))
    )
    _save_metrics(scored, f"{model_dir}/metrics", held_out_auc=auc)
    return scored.drop("rawPrediction")


def lifetime_value_prediction(t: Store, model_dir: str, months: int = 12) -> DataFrame:
    """Predicted spend over the next ``months`` months, learned from history up to R - ``months``.

    The target is the header spend in (C, R].  Gradient-boosted trees with
    absolute loss (the median, which matches the mean-absolute-error goal)
    are trained outside the hold-out and saved to ``model_dir/model``.  The
    held-out mean absolute error of the model and of the baseline "next year
    equals last year" are written to ``model_dir/metrics``.
    Columns: customer_id, predicted_spend, actual_spend.
    """
    latest = t.invoice.agg(F.max("invoice_date")).scalar()
    cutoff = months_before(latest, months)
    after = t.invoice.where(F.col("invoice_date") > cutoff).groupBy("customer_id").agg(
        F.sum("total").alias("actual")
    )
    base_start = months_before(cutoff, months)
    before = t.invoice.where((F.col("invoice_date") > base_start) & (F.col("invoice_date") <= cutoff)).groupBy(
        "customer_id"
    ).agg(F.sum("total").alias("baseline"))
    # Fitting, scoring and evaluation all read the features: compute them once.
    data = cut_lineage(
        buyer_features(t, cutoff)
        .join(after, "customer_id", "left")
        .join(before, "customer_id", "left")
        .withColumn("actual_spend", money(F.coalesce("actual", F.lit(0))))
        .withColumn("label", F.col("actual_spend").cast("double"))
        .withColumn("baseline", F.coalesce(F.col("baseline").cast("double"), F.lit(0.0)))
    )
    stages = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxDepth=4, maxIter=60,
                     stepSize=0.1, seed=7),
    ])
    model = stages.fit(data.where(~_held_out()))
    model.write().overwrite().save(f"{model_dir}/model")
    scored = model.transform(data).withColumn("predicted_spend", F.greatest(F.col("prediction"), F.lit(0.0)))
    errors = scored.where(_held_out()).agg(
        F.avg(F.abs(F.col("predicted_spend") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("baseline_mae"),
    ).first()
    _save_metrics(scored, f"{model_dir}/metrics", model_mae=errors["model_mae"], baseline_mae=errors["baseline_mae"])
    return scored.select("customer_id", "predicted_spend", "actual_spend")


def load_model(path: str) -> PipelineModel:
    """A model saved by :func:`churn_prediction` or :func:`lifetime_value_prediction`."""
    return PipelineModel.load(path)


def _score(value: Column, cuts: Column, higher_is_better: bool) -> Column:
    """1..5 from the position of ``value`` among four quintile cut points."""
    above = sum((F.when(value > cuts[i], 1).otherwise(0) for i in range(4)), F.lit(0))
    return (above + 1) if higher_is_better else (F.lit(5) - above)


def customer_segments(t: Store) -> DataFrame:
    """Recency-frequency-monetary segments of all buyers.

    Recency is days from a buyer's last invoice to the latest invoice in
    the data; frequency counts invoices; monetary sums header totals.  Each
    is scored 1-5 against population quintiles (cut points from
    ``percentile_approx``, one small aggregate), and the scores map to a
    segment.  Buyers who never bought are 'prospect'.
    Columns: customer_id, recency_days, frequency, monetary, r_score,
    f_score, m_score, segment.
    """
    latest = t.invoice.agg(F.max("invoice_date")).scalar()
    per = t.invoice.groupBy("customer_id").agg(
        F.datediff(F.to_date(latest), F.to_date(F.max("invoice_date"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money(F.coalesce(F.sum("total"), F.lit(0))).alias("monetary"),
    )
    q = [0.2, 0.4, 0.6, 0.8]
    # One small aggregate yields all three sets of cut points.
    cuts = per.agg(F.struct(
        F.percentile_approx("recency_days", q, 10_000).alias("r"),
        F.percentile_approx("frequency", q, 10_000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), q, 10_000).alias("m"),
    )).scalar()
    cuts_r, cuts_f, cuts_m = cuts["r"], cuts["f"], cuts["m"]
    scored = per.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score(F.col("recency_days"), cuts_r, False).alias("r_score"),
        _score(F.col("frequency"), cuts_f, True).alias("f_score"),
        _score(F.col("monetary").cast("double"), cuts_m, True).alias("m_score"),
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when(f >= 4, "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r <= 2) & (f >= 3), "at_risk")
        .when(r <= 2, "hibernating")
        .otherwise("regular")
    )
    buyers = t.buyer.select("customer_id")
    return buyers.join(scored.withColumn("segment", segment), "customer_id", "left").select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("r_score").cast("int"), F.col("f_score").cast("int"), F.col("m_score").cast("int"),
        F.coalesce("segment", F.lit("prospect")).alias("segment"),
    )


def track_recommendations(t: Store, k: int = 10) -> DataFrame:
    """Up to ``k`` tracks per buyer that the buyer has not bought, from its genre preferences.

    A track's popularity is its number of distinct buyers; a buyer's weight
    for a genre is the share of its distinct tracks in that genre.  The
    score of an unbought track is weight(genre) * popularity, and each
    buyer gets its ``k`` best (ties to the lower track_id).

    Exact without scoring every (buyer, track) pair: within a genre the
    candidates are ordered by popularity alone, so a buyer who bought b
    tracks of genre g finds its best unbought ones among g's top k + b.
    Each (buyer, genre) therefore expands to the blocks of
    :data:`RANK_BLOCK` ranks covering 1..k + b, joined on (genre, block) and
    trimmed to rank k + b, so a buyer with very many purchases expands to
    few rows, not one per rank.  Nearly all buyers of a genre want its first
    block, so the ranks that anyone needs are copied :data:`GENRE_SPREAD`
    times and buyers are dealt to the copies, which spreads a favourite genre
    over as many tasks.
    Columns: customer_id, rank, track_id, track_name, score.
    """
    genres = t.track.where(F.col("genre_id").isNotNull()).select("track_id", "genre_id")
    # Bought (buyer, genre, track) feeds popularity, preferences and the exclusion of
    # bought tracks; it is written once to the checkpoint folder instead of being
    # recomputed from the line table three times.  Repeated lines need no step of
    # their own: a buyer's track counts once.
    tasks = invoice_tasks(t.invoice_line)
    sold = dealt(t.invoice_line.select("invoice_id", "track_id"), tasks, "invoice_id").join(
        t.invoice.select("invoice_id", "customer_id"), "invoice_id")
    bought = cut_lineage(
        dealt(sold.select("customer_id", "track_id"), tasks, "customer_id").distinct().join(genres, "track_id")
    )
    popularity = bought.groupBy("genre_id", "track_id").agg(F.count(F.lit(1)).alias("buyers"))
    # A genre can hold a large share of the catalogue: number its tracks with a
    # range-partitioned sort rather than one window task per genre.
    ranked = spread_row_number(
        popularity, ["genre_id"], [F.desc("buyers"), F.asc("track_id")], "genre_rank"
    ).withColumn("rank_block", F.floor((F.col("genre_rank") - 1) / RANK_BLOCK))
    per_genre = bought.groupBy("customer_id", "genre_id").agg(F.count(F.lit(1)).alias("b"))
    weights = per_genre.withColumn(
        "weight", F.col("b") / F.sum("b").over(Window.partitionBy("customer_id"))
    )
    most_bought = per_genre.agg(F.coalesce(F.max("b"), F.lit(0))).scalar()
    popular = ranked.where(F.col("genre_rank") <= most_bought + F.lit(k)).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(GENRE_SPREAD - 1))))
    wanted = weights.select(
        "customer_id", "genre_id", "weight", "b",
        F.pmod(F.hash("customer_id"), F.lit(GENRE_SPREAD)).alias("copy"),
        F.explode(F.sequence(F.lit(0), F.floor((F.col("b") + F.lit(k) - 1) / RANK_BLOCK))).alias("rank_block"),
    )
    key = ["customer_id", "genre_id", "track_id"]
    candidates = (
        wanted.join(popular, ["genre_id", "rank_block", "copy"])
        .where(F.col("genre_rank") <= F.col("b") + F.lit(k))
        .select(*key, (F.col("weight") * F.col("buyers")).alias("score"), F.lit(False).alias("has"))
    )
    # Candidates meet the buyer's own tracks in the task that then ranks them, so they are shuffled once.
    both = candidates.unionByName(bought.select(*key, F.lit(None).cast("double").alias("score"), F.lit(True).alias("has")))
    both = both.repartition("customer_id") if tasks is None else dealt(both, tasks * CANDIDATES_PER_LINE, "customer_id")
    unbought = both.groupBy(*key).agg(F.max("score").alias("score"), F.max("has").alias("has")).where(~F.col("has"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("track_id"))
    names = t.track.select("track_id", F.col("name").alias("track_name"))
    return (
        unbought.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .join(names, "track_id")
        .select("customer_id", F.col("rank").cast("int"), "track_id", "track_name", "score")
    )
