"""Model-based analyses: quality on held-out buyers, and exactness of the recommender."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cadenza.operators import models
from cadenza.plans.facts import distinct_lines
from cadenza.sources.tables import read_store
from tests.fixture import small_store


def test_churn_model_beats_chance(spark, data_dir, scratch):
    t = read_store(spark, f"{data_dir}/sf0.01")
    out = models.churn_prediction(t, scratch)
    assert out.columns == ["customer_id", "churn_probability", "churned"]
    auc = spark.read.parquet(f"{scratch}/metrics").first()["held_out_auc"]
    assert auc >= 0.70
    bad = out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
    assert bad == 0
    assert models.load_model(f"{scratch}/model") is not None


def test_spend_model_beats_last_year(spark, data_dir, scratch):
    t = read_store(spark, f"{data_dir}/sf0.01")
    out = models.lifetime_value_prediction(t, scratch)
    m = spark.read.parquet(f"{scratch}/metrics").first()
    assert m["model_mae"] < m["baseline_mae"]
    assert out.where(F.col("predicted_spend") < 0).count() == 0


def test_segments_cover_every_buyer(spark, data_dir):
    t = read_store(spark, f"{data_dir}/sf0.01")
    out = models.customer_segments(t)
    assert out.count() == t.buyer.count()
    assert out.where(F.col("segment").isNull()).count() == 0
    assert out.where("frequency is null").select("segment").distinct().collect()[0][0] == "prospect"


def _brute_force(t, k):
    lines = distinct_lines(t).join(t.invoice.select("invoice_id", "customer_id"), "invoice_id").collect()
    genre = {r["track_id"]: r["genre_id"] for r in t.track.collect() if r["genre_id"] is not None}
    bought = defaultdict(set)
    for r in lines:
        bought[r["customer_id"]].add(r["track_id"])
    pop = Counter(tr for s in bought.values() for tr in s)
    out = {}
    for c, s in bought.items():
        g = Counter(genre[x] for x in s if x in genre)
        total = sum(g.values())
        if not total:
            continue
        cands = [(g[genre[x]] / total * pop[x], x) for x in pop if x in genre and x not in s and g[genre[x]]]
        cands.sort(key=lambda p: (-p[0], p[1]))
        out[c] = [x for _, x in cands[:k]]
    return out


def test_recommendations_match_brute_force(spark):
    t = small_store(spark)
    got = defaultdict(list)
    for r in models.track_recommendations(t, k=2).orderBy("customer_id", "rank").collect():
        got[r["customer_id"]].append(r["track_id"])
    assert dict(got) == {c: v for c, v in _brute_force(t, 2).items() if v}


def test_recommendations_match_brute_force_on_tables(spark, data_dir):
    t = read_store(spark, f"{data_dir}/sf0.001")
    got = defaultdict(list)
    for r in models.track_recommendations(t, k=5).orderBy("customer_id", "rank").collect():
        got[r["customer_id"]].append(r["track_id"])
    assert dict(got) == {c: v for c, v in _brute_force(t, 5).items() if v}
