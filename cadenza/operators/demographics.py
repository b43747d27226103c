"""Who the buyers are, and which of their traits go with churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import money, months_before, normalised, ratio
from cadenza.operators.churn import buyers_at_risk
from cadenza.operators.customers import tenure_label
from cadenza.operators.payments import payment_method
from cadenza.sources.tables import Store

OLDEST = 110


def age(birth_date: str, on: Column) -> Column:
    """Completed years on a date; NULL for a missing or impossible birth date.

    A birthday of 29 February falls on 1 March in other years.
    """
    born, day = F.col(birth_date), lambda d: F.month(d) * 100 + F.dayofmonth(d)
    years = F.year(on) - F.year(born) - (day(on) < day(born)).cast("int")
    return F.when((born <= on) & (years <= OLDEST), years)


def age_from(birth_date: str, on: Column) -> Column:
    """The ten-year age group on a date, by its lowest age."""
    return age(birth_date, on) - age(birth_date, on) % 10


def _traits(t: Store, profile: DataFrame) -> DataFrame:
    """``customer_id``, ``country``, ``gender`` and ``age_from`` of every buyer."""
    latest = F.to_date(t.invoice.agg(F.max("invoice_date")).scalar())
    return t.buyer.select("customer_id", "country").join(profile, "customer_id", "left").select(
        "customer_id", "country", normalised("gender").alias("gender"), age_from("birth_date", latest).alias("age_from"))


def customer_demographics(t: Store, profile: DataFrame) -> DataFrame:
    """Buyers, their share and their header spend by country of residence, gender and age group.

    Every buyer counts once, with or without profile or purchases; NULL is a
    group of its own.  Ages are those on the day of the latest invoice.
    Columns: country, gender, age_from, customers, customer_share, total_spent.
    """
    spent = t.invoice.groupBy("customer_id").agg(F.sum("total").alias("spent"))
    groups = _traits(t, profile).join(spent, "customer_id", "left").groupBy("country", "gender", "age_from").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("spent").alias("spent"))
    everyone = t.buyer.agg(F.count(F.lit(1))).scalar()
    return groups.select("country", "gender", "age_from", "customers", ratio("customers", everyone).alias("customer_share"),
                         money(F.coalesce("spent", F.lit(0))).alias("total_spent"))


def usual_payment_method(t: Store, payment: DataFrame, until: Column) -> DataFrame:
    """``customer_id`` and the known ``payment_method`` of most of a buyer's payments up to ``until``; ties go to the first in byte order."""
    header = t.invoice.where(F.col("invoice_date") <= until).select("invoice_id", "customer_id")
    used = payment.join(header, "invoice_id").groupBy("customer_id", payment_method().alias("method")).count()
    return used.where("method is not null").groupBy("customer_id").agg(
        F.min_by("method", F.struct(-F.col("count"), "method")).alias("payment_method"))


def churn_risk_factors(t: Store, profile: DataFrame, payment: DataFrame, threshold_days: int = 1100) -> DataFrame:
    """How often buyers with a trait stop buying or spend less, against all buyers.

    Considers the buyers of :func:`cadenza.operators.churn.segment_churn_risk`.
    Each buyer's traits are gathered in one row and unfolded, so all factors are
    counted in one pass and add up to the same buyers.  Tenure runs from the
    first to the last invoice a year before the latest one, as that was known
    before the risk showed.
    Columns: factor, value (NULL if unknown), customers, at_risk,
    at_risk_share, lift (at_risk_share over that of all buyers).
    """
    a_year_ago = months_before(t.invoice.agg(F.max("invoice_date")).scalar(), 12)
    buyers = (buyers_at_risk(t).join(_traits(t, profile), "customer_id")
              .join(usual_payment_method(t, payment, a_year_ago), "customer_id", "left"))
    factors = {"country": F.col("country"), "gender": F.col("gender"), "age": F.col("age_from").cast("string"),
               "tenure": tenure_label(threshold_days), "payment_method": F.col("payment_method")}
    unfolded = buyers.select("at_risk", F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), value.alias("value")) for name, value in factors.items()])).alias("trait"))
    counts = unfolded.groupBy("trait.factor", "trait.value").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("at_risk").alias("at_risk"))
    everyone = Window.partitionBy("factor")
    share = ratio("at_risk", "customers")
    overall = ratio(F.sum("at_risk").over(everyone), F.sum("customers").over(everyone))
    return counts.select("factor", "value", "customers", "at_risk", share.alias("at_risk_share"), F.try_divide(share, overall).alias("lift"))


def regional_churn_factors(t: Store, profile: DataFrame) -> DataFrame:
    """How churn in a city goes with the age, gender, spending and habits of its buyers.

    Considers the buyers of :func:`cadenza.operators.churn.segment_churn_risk`;
    a region is their country and city.  Each factor is a mean over a region's
    buyers: age in years, share of women among those of known gender, and spend
    and number of orders up to a year before the latest invoice.  Every region
    counts alike.  Columns: factor, regions (those where it is known),
    correlation (Pearson's, of factor and share at risk; NULL if either is the
    same everywhere).
    """
    latest = F.to_date(t.invoice.agg(F.max("invoice_date")).scalar())
    known = profile.select("customer_id", age("birth_date", latest).alias("age"),
                           (normalised("gender") == "female").cast("int").alias("female"))
    cents = (F.col("spent") * 100).cast("long")  # whole numbers, so that equal means are equal
    regions = (buyers_at_risk(t).join(t.buyer.select("customer_id", "country", "city"), "customer_id")
               .join(known, "customer_id", "left").groupBy("country", "city")
               .agg(F.avg("at_risk").alias("churn"), F.avg("age").alias("age"), F.avg("female").alias("female"),
                    F.avg(cents).alias("spend"), F.avg("orders").alias("orders")))

    def measured(factor: str) -> Column:
        churn = F.when(F.col(factor).isNotNull(), F.col("churn"))
        varies = (F.min(factor) < F.max(factor)) & (F.min(churn) < F.max(churn))
        correlation = F.try_divide(F.covar_pop(factor, "churn"), F.stddev_pop(factor) * F.stddev_pop(churn))
        return F.struct(F.lit(factor).alias("factor"), F.count(factor).alias("regions"),
                        F.when(varies, correlation).alias("correlation"))

    factors = regions.agg(F.array(*[measured(f) for f in ("age", "female", "spend", "orders")]).alias("factors"))
    return factors.select(F.inline("factors"))
