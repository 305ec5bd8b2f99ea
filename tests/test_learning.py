"""Tests for the ML models, using exact linear algebra references and holdout accuracy."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.plans.learning.factors import (
    MAX_GRAM_WINDOWS,
    extract_factors,
    return_factors,
)
from tallyhouse.plans.learning.overdraft import (
    RISK_QUALITY,
    build_examples,
    overdraft_risk_scores,
    score_holdout,
)
from tallyhouse.plans.learning.profiles import (
    SEGMENT_FEATURES,
    investor_segments,
    rank_anomalies,
    unusual_account_scores,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import Store
from tests.building import quote, rows, write_tables
from tests.comparing import assert_same_rows, run_sql_definition


@pytest.mark.parametrize("max_gram_windows", [MAX_GRAM_WINDOWS, 0])
def test_factors_match_dense_svd(sample, max_gram_windows):
    spark, input_dir = sample
    ratios = run_sql_definition("five_minute_ratios", input_dir).to_pandas()
    returns = np.log(ratios.pivot(index="slot", columns="stock_id", values="ratio"))
    returns = returns.clip(-0.02, 0.02).fillna(0)
    _, singular_values, components = np.linalg.svd(
        returns - returns.mean(), full_matrices=False
    )

    actual = extract_factors(
        Inputs(spark, str(input_dir)).quotes, max_gram_windows
    ).toPandas()
    assert len(actual) == 3 * len(returns.columns)
    for factor, loadings in actual.sort_values("stock_id").groupby("factor"):
        component = components[factor - 1]
        sign = np.sign(component[np.abs(component).argmax()])
        np.testing.assert_allclose(loadings["loading"], sign * component, atol=1e-9)
        explained_variance_ratio = singular_values[factor - 1] ** 2 / sum(
            singular_values**2
        )
        np.testing.assert_allclose(loadings["variance_share"], explained_variance_ratio)


def test_perfectly_correlated_stocks_have_a_single_factor(spark, tmp_path):
    quotes = [
        quote(step, 300 * step, stock, 100.0 + step % 3)
        for stock in "AB"
        for step in range(9)
    ]
    factors_df = return_factors(spark, str(write_tables(tmp_path, quote_log=quotes)))
    assert rows(factors_df) == [
        (stock, 1, pytest.approx(0.5**0.5), pytest.approx(1)) for stock in "AB"
    ]


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, medium_dir):
    segments_df = investor_segments(spark, str(medium_dir))
    assert_same_rows(
        segments_df.drop("segment"), run_sql_definition("account_profiles", medium_dir)
    )
    segments_pdf = segments_df.toPandas()
    points = np.log1p(segments_pdf[list(SEGMENT_FEATURES)].to_numpy(float))
    points = (points - points.mean(0)) / points.std(0)

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(40):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(1)
            )
        return compute_squared_distances(centroids).min(1).sum()

    labels = segments_pdf["segment"].to_numpy()
    squared_distances = compute_squared_distances(compute_centroids(labels))
    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    assert squared_distances[np.arange(len(labels)), labels].sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(50))
    )


def test_outlier_account_ranks_first(either_spark):
    inliers = [(uid, 10.0 * uid, 9.0 * uid + uid % 7, 1.0) for uid in range(1, 200)]
    features_df = either_spark.createDataFrame(
        [*inliers, (999, 20.0, 1500.0, 1.0)],
        "uid long, paid_in double, paid_out double, same double",
    )
    ranked = rows(rank_anomalies(features_df), "place", "uid", "score")
    assert ranked[0][1] == 999
    assert [rank for rank, *_ in ranked] == list(range(1, 201))
    assert [score for *_, score in ranked] == sorted(
        (row[2] for row in ranked), reverse=True
    )


def test_every_known_user_gets_a_finite_anomaly_score(spark, awkward_dir):
    inputs = Inputs(spark, str(awkward_dir))
    tables = (inputs.cash, inputs.positions, inputs.ledger, inputs.trades)
    users = {uid for table in tables for (uid,) in rows(table, "uid")} - {None}
    scores = dict(rows(unusual_account_scores(spark, str(awkward_dir)), "uid", "score"))
    assert scores.keys() == users
    assert np.isfinite(list(scores.values())).all()


def test_overdraft_holdout_uses_last_two_cutoffs(sample):
    spark, input_dir = sample
    scores_df = overdraft_risk_scores(spark, str(input_dir))
    assert_same_rows(
        scores_df.drop("risk"), run_sql_definition("held_out_overdrafts", input_dir)
    )
    assert all(0 <= risk <= 1 for (risk,) in rows(scores_df, "risk"))


def test_overdraft_holdout_auc_meets_threshold_and_matches_reported_metric(
    spark, large_dir, tmp_path
):
    scores = overdraft_risk_scores(spark, str(large_dir), str(tmp_path)).toPandas()
    risks = scores["risk"].to_numpy()
    went_negative = scores["went_negative"].to_numpy()
    auc = (risks[went_negative][:, None] > risks[~went_negative]).mean()
    assert auc >= 0.85
    reported_metrics = Store.open(spark, str(tmp_path)).read(RISK_QUALITY).first()
    assert reported_metrics.area_under_roc == pytest.approx(auc, abs=0.005)


def test_post_cutoff_data_does_not_leak_into_risk_scores(spark, medium_dir):
    inputs = Inputs(spark, str(medium_dir))
    cutoff = min(
        run_sql_definition("held_out_overdrafts", medium_dir)["cutoff"].to_pylist()
    )

    def compute_risks(cash_df):
        scores_df = score_holdout(
            build_examples(cash_df, inputs.positions, inputs.trades)
        )
        return dict(rows(scores_df.where(col("cutoff") == cutoff), "uid", "risk"))

    perturbed_cash = when(col("ts") >= cutoff, -col("cash_value")).otherwise(
        col("cash_value")
    )
    assert compute_risks(
        inputs.cash.withColumn("cash_value", perturbed_cash)
    ) == pytest.approx(compute_risks(inputs.cash))


def check_suggestions(recommendations_df, input_dir):
    """Validate the recommendations and return holdout size, hits and popularity baseline hits."""
    training = defaultdict(set)
    held_out = {}
    recommendations = defaultdict(list)
    for row in run_sql_definition("stock_dealings", input_dir).to_pylist():
        if row["is_held_out"]:
            held_out[row["uid"]] = row["stock_id"]
        else:
            training[row["uid"]].add(row["stock_id"])
    user_counts = Counter(stock for stocks in training.values() for stock in stocks)
    stocks_by_popularity = sorted(
        user_counts, key=lambda stock: (-user_counts[stock], stock)
    )
    for uid, *recommendation in rows(recommendations_df):
        recommendations[uid].append(recommendation)

    hits = popularity_hits = 0
    assert recommendations.keys() <= training.keys()
    for uid, seen_stocks in training.items():
        candidates = [
            stock for stock in stocks_by_popularity if stock not in seen_stocks
        ]
        ranks, stocks, scores, hit_flags = (
            zip(*recommendations[uid]) if recommendations[uid] else [()] * 4
        )
        assert ranks == tuple(range(1, len(candidates[:10]) + 1))
        assert len(set(stocks).intersection(candidates)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)
        assert hit_flags == tuple(stock == held_out.get(uid) for stock in stocks)
        hits += sum(hit_flags)
        popularity_hits += held_out.get(uid) in candidates[:10]
    return len(held_out), hits, popularity_hits
