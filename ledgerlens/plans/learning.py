"""Peer clustering, sector prediction, revenue forecasts and value anomaly flags.

All four train or aggregate on Spark: features are built with DataFrame
aggregations, models are Spark ML estimators, and regressions and medians are
built-in aggregates (``regr_slope``, ``percentile_approx``) that combine
map-side, so no company's history is gathered in one task or on the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import normalize_label, ratio, statement_type_of
from ledgerlens.operators.view import core_facts
from ledgerlens.plans.reports import by_category, yearly_item
from ledgerlens.schemas import TOTAL_REVENUE
from ledgerlens.session import checkpoint_root
from ledgerlens.sources.tables import FinTables

LOG = logging.getLogger(__name__)

RATIO_FEATURES = ["roa", "roe", "debt_to_equity", "opex_ratio", "net_margin"]
# Ratios are clipped to this range before averaging so one tiny denominator
# cannot dominate a company's profile.
RATIO_CLIP = 5.0


# ---------------------------------------------------------------- clusters


def ratio_profiles(facts: DataFrame, company_list: DataFrame, core_metric_map: DataFrame) -> DataFrame:
    """Per company: yearly core ratios, clipped, averaged over its years."""
    yearly = by_category(core_facts(facts, company_list, core_metric_map), ["ticker", "period_year"])
    ratios = yearly.select(
        "ticker",
        ratio("net_income", "total_assets").alias("roa"),
        ratio("net_income", "total_equity").alias("roe"),
        ratio("total_liabilities", "total_equity").alias("debt_to_equity"),
        ratio("operating_expense", "revenue").alias("opex_ratio"),
        ratio("net_income", "revenue").alias("net_margin"),
    )
    clipped = [F.greatest(F.lit(-RATIO_CLIP), F.least(F.lit(RATIO_CLIP), F.col(c))) for c in RATIO_FEATURES]
    return ratios.groupBy("ticker").agg(
        F.count("*").alias("n_years"),
        *[F.coalesce(F.avg(c), F.lit(0.0)).alias(name) for c, name in zip(clipped, RATIO_FEATURES)],
    )


def cluster_profiles(profiles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means on standardised ratio profiles; returns profiles with ``cluster``."""
    assembler = VectorAssembler(inputCols=RATIO_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select(
        "ticker", F.col("cluster").cast("int").alias("cluster"), "n_years", *RATIO_FEATURES
    )


def company_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Peer clusters of configured companies by their yearly financial-ratio profiles."""
    t = FinTables(spark, base_dir)
    return cluster_profiles(ratio_profiles(t.stored_facts, t.company_list, t.core_metric_map), k)


# ---------------------------------------------------------------- sector classifier


@dataclass
class SectorModel:
    """Predictions of the sector classifier with its hold-out accuracy and size."""

    predictions: DataFrame
    holdout_accuracy: float | None
    holdout_size: int


def item_bags(raw: DataFrame) -> DataFrame:
    """Per raw ticker: its normalised labels, alone and qualified by statement type."""
    rows = raw.where(F.col("line_item").isNotNull())
    label = normalize_label("line_item")
    words = rows.select("ticker", label.alias("word")).unionByName(
        rows.select("ticker", F.concat_ws(":", statement_type_of("source_file"), label).alias("word"))
    )
    return words.groupBy("ticker").agg(F.collect_set("word").alias("words"))


def classify_sectors(raw: DataFrame, sector_map: DataFrame, holdout_fraction: int = 5, seed: int = 11) -> SectorModel:
    """Train on labelled tickers outside a hash-chosen hold-out fifth; predict every raw ticker.

    Features are the company's label words weighted by inverse document
    frequency, so items every company reports count little and
    sector-specific items count much; the model is multinomial naive Bayes.
    """
    bags = item_bags(raw).join(sector_map.select("ticker", F.col("sector").alias("label")), "ticker", "left")
    in_holdout = F.pmod(F.xxhash64("ticker", F.lit(seed)), F.lit(holdout_fraction)) == 0
    # One row per company, read by every fitting step.
    checkpoint_root(raw.sparkSession)
    bags = bags.withColumn("holdout", in_holdout & F.col("label").isNotNull()).checkpoint()
    training = bags.where(F.col("label").isNotNull() & ~F.col("holdout"))
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip")
    vectorizer = HashingTF(inputCol="words", outputCol="tf", binary=True, numFeatures=1 << 18)
    # A word of a single company says nothing about others.
    weighting = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    # Smoothing adds to every hash bucket, most of which are empty, so it must be small.
    bayes = NaiveBayes(featuresCol="features", labelCol="y", modelType="multinomial", smoothing=0.005)
    model = Pipeline(stages=[indexer, vectorizer, weighting, bayes]).fit(training)
    labels = model.stages[0].labels
    scored = bags
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=labels)
    predictions = decode.transform(scored).select("ticker", "predicted_sector", "label", "holdout")
    check = predictions.where("holdout").agg(
        F.count("*").alias("n"), F.count_if(F.col("predicted_sector") == F.col("label")).alias("hits")
    ).first()
    accuracy = (check["hits"] / check["n"]) if check["n"] else None
    return SectorModel(predictions.drop("holdout"), accuracy, int(check["n"]))


def sector_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted sector of every raw ticker, learnt from the hand-kept labels.

    The hold-out accuracy is logged; ``classify_sectors`` returns it too.
    """
    t = FinTables(spark, base_dir)
    model = classify_sectors(t.raw_rows, t.sector_map)
    LOG.info(
        "sector classifier hold-out accuracy %s on %d labelled companies",
        "n/a" if model.holdout_accuracy is None else f"{model.holdout_accuracy:.3f}",
        model.holdout_size,
    )
    return model.predictions


# ---------------------------------------------------------------- revenue forecast


def forecast_revenue(yearly: DataFrame, window_years: int = 5) -> DataFrame:
    """Next-year revenue per company from a least-squares trend over its latest years.

    ``yearly`` has ``ticker, year, amount``. With one year of history the
    forecast is that year's revenue.
    """
    recent = yearly.where(F.col("amount").isNotNull()).withColumn(
        "r", F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("year")))
    ).where(F.col("r") <= window_years)
    x = F.col("year").cast("double")
    y = F.col("amount").cast("double")
    fit = recent.groupBy("ticker").agg(
        F.count("*").alias("n_years"),
        F.max("year").alias("last_year"),
        F.max_by("amount", "year").alias("last_revenue"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    next_year = F.col("last_year") + 1
    trend = F.col("intercept") + F.col("slope") * next_year.cast("double")
    return fit.select(
        "ticker",
        F.col("last_year").cast("int").alias("last_year"),
        "last_revenue",
        next_year.cast("int").alias("forecast_year"),
        F.when(F.col("n_years") >= 2, trend).otherwise(F.col("last_revenue").cast("double")).alias("forecast_revenue"),
        "n_years",
        F.when(F.col("n_years") >= 2, F.lit("linear_trend")).otherwise(F.lit("last_value")).alias("method"),
    )


def revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of next year's total revenue per configured company."""
    return forecast_revenue(yearly_item(FinTables(spark, base_dir), TOTAL_REVENUE))


# ---------------------------------------------------------------- anomaly flags

SERIES = ["ticker", "statement_type", "line_item"]


def flag_anomalies(
    facts: DataFrame,
    min_points: int = 3,
    slip_factor: float = 500.0,
    outlier_mads: float = 6.0,
) -> DataFrame:
    """Facts unusual for their company and line item, with the reason.

    * ``unit_slip``: the magnitude is at least ``slip_factor`` times larger or
      smaller than the series median's (a thousand-fold unit mistake).
    * ``sign_flip``: the sign differs from the median's and the magnitude is
      at least half the median's.
    * ``outlier``: more than ``outlier_mads`` scaled median absolute
      deviations from the median.
    Only series of at least ``min_points`` facts are judged.
    """
    v = F.col("value").cast("double")
    rows = facts.where(F.col("value").isNotNull()).select(*SERIES, "period", "value", v.alias("v"))
    centre = rows.groupBy(*SERIES).agg(
        F.count("*").alias("n"), F.percentile_approx("v", 0.5, 10000).alias("median")
    )
    rows = rows.join(centre.where(F.col("n") >= min_points), SERIES)
    spread = rows.groupBy(*SERIES).agg(
        F.percentile_approx(F.abs(F.col("v") - F.col("median")), 0.5, 10000).alias("mad")
    )
    rows = rows.join(spread, SERIES)
    size = F.abs("v")
    base = F.abs("median")
    flag = (
        F.when(
            (base > 0) & (size > 0) & ((size >= base * slip_factor) | (size * slip_factor <= base)),
            F.lit("unit_slip"),
        )
        .when((base > 0) & (F.signum("v") * F.signum("median") < 0) & (size >= base * 0.5), F.lit("sign_flip"))
        .when(
            (F.col("mad") > 0) & (F.abs(F.col("v") - F.col("median")) > F.col("mad") * 1.4826 * outlier_mads),
            F.lit("outlier"),
        )
    )
    return (
        rows.withColumn("flag", flag)
        .where(F.col("flag").isNotNull())
        .select(*SERIES, "period", "value", "median", "mad", "flag")
    )


def value_anomaly_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored facts flagged as unit slips, sign flips or outliers within their series."""
    return flag_anomalies(FinTables(spark, base_dir).stored_facts)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = (
    "company_clusters",
    "sector_classifier",
    "revenue_forecast",
    "value_anomaly_flags",
)
