"""Predict which accounts will go into margin debt within the next hour."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    exp,
    isnotnull,
    last,
    lead,
    lit,
    log1p,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.arrays import dot_product, number_array
from tallyhouse.functions.clock import (
    HOUR,
    floor_to,
    from_epoch_millis,
    to_epoch_millis,
)
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.money import zero_if_null, positive_part, effective_amount
from tallyhouse.model import POSITIONS
from tallyhouse.operators.changelog import deduplicate_records
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.latest import BY_TIME
from tallyhouse.operators.series import forward_fill_periods
from tallyhouse.plans.basics import deduplicate_complete_trades
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.scratch import materialize, output_folder
from tallyhouse.sources.store import Store, Table

HOLDOUT_HOURS = 2

RISK_SCORES = Table(
    "overdraft_risk",
    "uid bigint, cutoff timestamp, cash_value double, went_negative boolean, risk double",
    key=("uid", "cutoff"),
)
RISK_QUALITY = Table(
    "overdraft_risk_quality",
    "examples bigint, overdrafts bigint, brier_score double, area_under_roc double",
)

logger = logging.getLogger(__name__)


def build_examples(
    cash: DataFrame, positions: DataFrame, trades: DataFrame
) -> DataFrame:
    """Build one example per user and hourly cutoff in the cash log, excluding users then in debt.

    ``features`` use only data from before the ``cutoff``, and the ``went_negative`` label covers
    the following hour. The last two cutoffs are flagged ``is_held_out``.
    """
    (last_cutoff,) = cash.agg(
        zero_if_null(floor_to(to_epoch_millis(F.max("ts")) - 1, HOUR))
    ).first()
    events = union_by_name(
        cash.select(
            "uid", "ts", "seq", effective_amount("cash_value").alias("balance")
        ),
        deduplicate_records(positions, POSITIONS.key).select(
            "uid", "ts", lit(1).alias("changed")
        ),
        deduplicate_complete_trades(trades).select("uid", "ts", "quantity"),
    )
    aggregations = {
        "close": max_by("balance", when(isnotnull("balance"), struct(*BY_TIME))),
        "low": F.min("balance"),
        "high": F.max("balance"),
        "changes": F.count("changed"),
        "buys": count_if(col("quantity") > 0),
        "sells": count_if(col("quantity") < 0),
    }
    hourly = events.groupBy("uid", floor_to(to_epoch_millis(), HOUR).alias("hour")).agg(
        *alias_columns(aggregations)
    )
    hourly = forward_fill_periods(
        hourly, ["uid"], "hour", HOUR, lit(last_cutoff)
    ).withColumns({name: when(~col("is_quiet"), col(name)) for name in aggregations})

    history_window = Window.partitionBy("uid").orderBy("hour")
    cutoff = col("hour") + HOUR
    hourly = hourly.withColumn(
        "cash_value", last("close", ignorenulls=True).over(history_window)
    )
    examples = hourly.select(
        "uid",
        from_epoch_millis(cutoff).alias("cutoff"),
        "cash_value",
        (zero_if_null(lead("low").over(history_window)) < 0).alias("went_negative"),
        array(*_feature_columns(history_window)).alias("features"),
        (cutoff > last_cutoff - HOLDOUT_HOURS * HOUR).alias("is_held_out"),
    )
    return examples.where(
        (col("cash_value") >= 0) & (col("cutoff") <= from_epoch_millis(last_cutoff))
    )


def _feature_columns(history_window: WindowSpec) -> list[Column]:
    """Build features for overdraft history, cash balance, trading activity and balance range."""
    cash = col("cash_value")
    hourly_range = zero_if_null(col("high") - col("low"))
    in_debt = (zero_if_null("low") < 0).cast("double")
    activity = [zero_if_null(name) for name in ("changes", "buys", "sells")]
    avg_activity = [avg(count).over(history_window) for count in activity]
    magnitudes = [cash, F.max("high").over(history_window), *activity, *avg_activity]
    ranges = [
        hourly_range,
        avg(hourly_range).over(history_window),
        F.max(hourly_range).over(history_window),
    ]
    return [
        in_debt,
        F.max(in_debt).over(history_window),
        *(log1p(positive_part(magnitude)) for magnitude in magnitudes),
        *(cash_range / (cash_range + F.abs(cash) + 1) for cash_range in ranges),
    ]


def score_holdout(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the training set and return the holdout set with its ``risk``.

    If the training set has fewer than two classes, fall back to its smoothed overdraft rate.
    """
    examples = materialize(examples)
    training = examples.where(~col("is_held_out"))
    holdout = examples.where("is_held_out")
    num_examples, num_overdrafts = training.agg(
        F.count("*"), count_if("went_negative")
    ).first()
    if num_overdrafts in (0, num_examples):
        return holdout.withColumn(
            "risk", lit((num_overdrafts + 1) / (num_examples + 2))
        )
    labelled = training.select(
        array_to_vector("features").alias("features"),
        col("went_negative").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(labelled)
    log_odds = (
        dot_product("features", number_array(model.coefficients.toArray()))
        + model.intercept
    )
    return holdout.withColumn("risk", 1 / (1 + exp(-log_odds)))


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics. ROC AUC is null unless both classes are present."""
    labelled = scores.withColumn("label", col("went_negative").cast("double"))
    roc_auc = None
    if labelled.select("label").distinct().count() == 2:
        roc_auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled
        )
    return labelled.agg(
        F.count("*").alias("examples"),
        count_if("went_negative").alias("overdrafts"),
        avg((col("risk") - col("label")) ** 2).alias("brier_score"),
        lit(roc_auc).cast("double").alias("area_under_roc"),
    )


def overdraft_risk_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an overdraft risk model on earlier hours and score the last two hours."""
    inputs = Inputs(spark, input_dir)
    store = Store.open(spark, output_folder(spark, output_dir))
    examples = build_examples(inputs.cash, inputs.positions, inputs.trades)
    scores = store.replace(RISK_SCORES, score_holdout(examples))
    metrics = store.replace(RISK_QUALITY, evaluate_scores(scores))
    store.commit()
    logger.info("overdraft risk on the held-out hours: %s", metrics.first().asDict())
    return scores
