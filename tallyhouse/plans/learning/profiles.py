"""Account behaviour profiles for segmentation and anomaly detection."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    count,
    count_distinct,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    transform,
)

from tallyhouse.functions.arrays import (
    array_sum,
    dot_product,
    number_array,
    elementwise_product,
)
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import (
    negative_part,
    positive_part,
    effective_amount,
    exact_sum_as_double,
)
from tallyhouse.model import CASH, LEDGER
from tallyhouse.operators.changelog import deduplicate_records
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.timeline import with_global_row_number
from tallyhouse.plans.basics import (
    deduplicate_complete_trades,
    counted_ledger_records,
    get_active_entries,
)
from tallyhouse.session import concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize

SEGMENTS = 4
SEGMENT_FEATURES = ("trades", "stocks", "peak_cash", "peak_debt")
# K-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
SEGMENT_SEEDS = (1, 2, 3, 4)

# Fraction of the highest-scoring accounts excluded when refitting the anomaly baseline.
TRIM_FRACTION = 0.02
# Added to the covariance diagonal to keep scores finite when a feature is constant in the baseline.
VARIANCE_FLOOR = 0.05


def profile_accounts(
    cash: DataFrame, positions: DataFrame, trades: DataFrame
) -> DataFrame:
    """Compute trade and stock counts, peak cash and peak debt for each user with a cash record."""
    peak_balances, stock_counts, trade_counts = _basic_features(cash, positions, trades)
    profiles = peak_balances.join(stock_counts, "uid", "left").join(
        trade_counts, "uid", "left"
    )
    return profiles.select("uid", *SEGMENT_FEATURES).fillna(0)


def _basic_features(
    cash: DataFrame, positions: DataFrame, trades: DataFrame
) -> list[DataFrame]:
    balance = effective_amount("cash_value")
    return [
        cash.groupBy("uid").agg(
            F.max(positive_part(balance)).alias("peak_cash"),
            F.max(negative_part(balance)).alias("peak_debt"),
        ),
        positions.groupBy("uid").agg(count_distinct("stock_id").alias("stocks")),
        trades.groupBy("uid").agg(count_distinct("trade_id").alias("trades")),
    ]


def assign_segments(profiles: DataFrame) -> DataFrame:
    """Assign a ``segment`` using k-means on log-transformed, standardized profile features."""
    profiles = materialize(profiles)
    if profiles.limit(2).count() < 2:
        return profiles.withColumn("segment", lit(0))
    log_features = [log1p(name) for name in SEGMENT_FEATURES]
    stats = profiles.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    standardized = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*standardized)))

    estimators = (
        KMeans(k=SEGMENTS, seed=seed, maxIter=100, tol=1e-3) for seed in SEGMENT_SEEDS
    )
    models = concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.setPredictionCol("segment").transform(features).drop("features")


def build_behaviour_features(
    cash: DataFrame, positions: DataFrame, ledger: DataFrame, trades: DataFrame
) -> DataFrame:
    """Build non-negative trading, payment and balance features for every user in any input."""
    volumes = (
        deduplicate_complete_trades(trades)
        .groupBy("uid")
        .agg(exact_sum_as_double(F.abs("quantity")).alias("shares"))
    )
    balance_changes = deduplicate_records(cash, CASH.key).groupBy("uid").count()
    payments = (
        get_active_entries(ledger)
        .groupBy("uid")
        .agg(
            count("*").alias("payments"),
            exact_sum_as_double(positive_part("inout_value")).alias("paid_in"),
            exact_sum_as_double(negative_part("inout_value")).alias("paid_out"),
        )
    )
    amendments = (
        deduplicate_records(counted_ledger_records(ledger), LEDGER.key)
        .groupBy("uid")
        .agg((count("*") - count_distinct("id")).alias("amendments"))
    )
    combined = union_by_name(
        *_basic_features(cash, positions, trades),
        volumes,
        balance_changes.withColumnRenamed("count", "balance_changes"),
        payments,
        amendments,
    )
    features = [F.max(name).alias(name) for name in combined.columns if name != "uid"]
    return combined.where(all_not_null("uid")).groupBy("uid").agg(*features).fillna(0)


def rank_anomalies(features: DataFrame) -> DataFrame:
    """Rank accounts by the Mahalanobis distance of their log features from a trimmed baseline.

    This also detects unusual combinations, such as large withdrawals without trading.
    ``main_feature`` is the feature that contributes most to an account's ``score``.
    """
    features = materialize(features)
    initial_scores = _with_anomaly_scores(features, usual=features)
    (threshold,) = (
        initial_scores.agg(percentile_approx("score", 1 - TRIM_FRACTION))
        .fillna(0)
        .first()
    )
    scored = _with_anomaly_scores(
        features, usual=initial_scores.where(F.col("score") <= threshold)
    )
    scored = scored.withColumn("closeness", -F.round("score", 9))
    ranked = with_global_row_number(scored, "place", order=("closeness", "uid"))
    return ranked.select("uid", "place", "score", "main_feature", *features.columns[1:])


def _with_anomaly_scores(accounts: DataFrame, usual: DataFrame) -> DataFrame:
    feature_names = [name for name in accounts.columns if name != "uid"]
    log_features = [log1p(name) for name in feature_names]
    upper_indices = np.triu_indices(len(feature_names))
    means, mean_products = usual.agg(
        array(*(avg(col) for col in log_features)),
        array(
            *(avg(log_features[i] * log_features[j]) for i, j in zip(*upper_indices))
        ),
    ).first()
    means = np.nan_to_num(np.array(means, dtype=float))
    moments = np.zeros((len(feature_names), len(feature_names)))
    moments[upper_indices] = moments.T[upper_indices] = np.nan_to_num(
        np.array(mean_products, dtype=float)
    )
    covariance = moments - np.outer(means, means)
    precision = np.linalg.inv(covariance + VARIANCE_FLOOR * np.eye(len(feature_names)))

    contributions = F.col("parts")
    weighted_deviations = transform(
        number_array(precision), lambda row: dot_product(row, "offsets")
    )
    return (
        accounts.withColumn(
            "offsets",
            array(*(col - mean for col, mean in zip(log_features, means.tolist()))),
        )
        .withColumn("parts", elementwise_product("offsets", weighted_deviations))
        .select(
            *accounts.columns,
            sqrt(positive_part(array_sum(contributions))).alias("score"),
            lit(feature_names)[
                array_position(contributions, array_max(contributions)) - 1
            ].alias("main_feature"),
        )
    )


def investor_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster users into four segments by trade count, distinct stocks, cash and margin usage."""
    inputs = Inputs(spark, input_dir)
    return assign_segments(
        profile_accounts(inputs.cash, inputs.positions, inputs.trades)
    )


def unusual_account_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank accounts by an anomaly score based on their trading, payments and balances."""
    inputs = Inputs(spark, input_dir)
    features = build_behaviour_features(
        inputs.cash, inputs.positions, inputs.ledger, inputs.trades
    )
    return rank_anomalies(features)
