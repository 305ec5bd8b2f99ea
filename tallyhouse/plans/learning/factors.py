"""Extract common factors from stock returns using principal component analysis (PCA).

Returns form a distributed matrix with one row per stock and one column per time window. The
decomposition runs on the window dimension, which does not grow with the number of stocks or quotes.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    row_number,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from tallyhouse.functions.arrays import dot_product, number_array
from tallyhouse.functions.money import zero_if_null
from tallyhouse.plans.analytics.market import RETURN_WINDOW, log_returns
from tallyhouse.sources.inputs import Inputs, empty_dataframe
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

FACTORS = 3
RETURN_LIMIT = 0.02
# Up to this many windows, the Gram matrix takes one pass and at most 32 MB. Above it, use SVD instead.
MAX_GRAM_WINDOWS = 2_000
# Variance at or below this fraction of the sum of squared returns is treated as rounding error.
RANK_TOLERANCE = 1e-13

LOADINGS_SCHEMA = "stock_id string, factor int, loading double, variance_share double"


def extract_factors(
    quotes: DataFrame, max_gram_windows: int = MAX_GRAM_WINDOWS
) -> DataFrame:
    """Compute each stock's loadings on the top principal components of clipped, centred returns."""
    clipped_return = least(greatest("value", lit(-RETURN_LIMIT)), lit(RETURN_LIMIT))
    returns = materialize(
        log_returns(quotes, RETURN_WINDOW).withColumn("value", clipped_return)
    )
    series, metrics = materialize_with_metrics(
        _build_centred_series(returns),
        windows=F.max(size("series")),
        variance=zero_if_null(F.sum(dot_product("series", "series"))),
        energy=zero_if_null(F.sum("energy")),
    )
    noise_floor = RANK_TOLERANCE * metrics["energy"]
    if metrics["variance"] <= noise_floor:
        return empty_dataframe(quotes.sparkSession, LOADINGS_SCHEMA)

    variances, components = _compute_principal_components(
        series, metrics["windows"] <= max_gram_windows
    )
    factors = [
        struct(
            lit(factor).alias("factor"),
            dot_product("series", number_array(component / np.sqrt(variance))).alias(
                "loading"
            ),
            lit(variance / metrics["variance"]).alias("variance_share"),
        )
        for factor, (variance, component) in enumerate(
            zip(variances.tolist(), components), start=1
        )
        if variance > noise_floor
    ]
    loadings = series.select("stock_id", inline(array(*factors)))
    signs = loadings.groupBy("factor").agg(
        signum(max_by("loading", F.abs("loading"))).alias("sign")
    )
    return loadings.join(signs, "factor").select(
        "stock_id",
        "factor",
        (col("loading") * col("sign")).alias("loading"),
        "variance_share",
    )


def _build_centred_series(returns: DataFrame) -> DataFrame:
    """Build a zero-filled, then mean-centred, return series per stock over all observed windows."""
    windows = returns.select("window").distinct()
    windows = windows.withColumn("slot", row_number().over(Window.orderBy("window")))
    num_windows = windows.count()
    previous_slot = lag("slot", default=0).over(
        Window.partitionBy("stock_id").orderBy("slot")
    )
    padded_segment = array_append(
        array_repeat(lit(0.0), col("slot") - previous_slot - 1), col("value")
    )
    dense_series = concat(
        flatten(sort_array(collect_list(struct("slot", "stretch")))["stretch"]),
        array_repeat(lit(0.0), num_windows - F.max("slot")),
    )
    return (
        returns.join(windows, "window")
        .withColumn("stretch", padded_segment)
        .groupBy("stock_id")
        .agg(
            dense_series.alias("series"),
            try_divide(F.sum("value"), lit(num_windows)).alias("mean"),
            F.sum(col("value") ** 2).alias("energy"),
        )
        .withColumn("series", transform("series", lambda value: value - col("mean")))
    )


def _compute_principal_components(
    series: DataFrame, use_gram_matrix: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top component variances and their unit eigenvectors over the time windows."""
    vectors = series.select(array_to_vector("series").alias("series"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
    if use_gram_matrix:
        variances, components = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
        return variances[::-1][:FACTORS], components.T[::-1][:FACTORS]
    svd = matrix.computeSVD(FACTORS)
    return svd.s.toArray() ** 2, svd.V.toArray().T


def return_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the top three return factors by explained variance, with each stock's loadings."""
    return extract_factors(Inputs(spark, input_dir).quotes)
