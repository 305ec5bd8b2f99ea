"""Skew-tolerant running aggregates that spread hot keys across tasks.

``Window.partitionBy(key)`` sorts all of a key's rows in one task. A :class:`Timeline` first detects
keys that exceed a task's share of the rows, and samples them to find split points that divide them
into slices. Each slice is then scanned independently, starting from a seed row that aggregates the
preceding slices. Sampling only affects the split points, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import Exact
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

# A key is hot if its row count exceeds both one share (total rows / shares) and a minimum.
SHARES_SETTING = "spark.tallyhouse.hotKey.shares"
MAX_SHARES = 20_000
MIN_ROWS_SETTING = "spark.tallyhouse.hotKey.minRows"
MIN_ROWS = 10_000
# Rows are first counted per hash bucket of keys. If no bucket is hot, no key can be.
BUCKETS_PER_SHARE = 32
# Slices are smaller than a share because hash partitioning assigns several to the same task.
SLICES_PER_SHARE = 4
SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over ordered rows. Nulls are ignored."""

    value: Column
    fold: Callable[[str], Column]
    includes_own_row: bool = True


def _last_non_null(name: str) -> Column:
    return last(name, ignorenulls=True)


def _exact_sum(name: str, frame: WindowSpec | None = None) -> Column:
    return Exact.of(name).sum(frame).stored()


def running_sum(value: Column | Exact) -> RunningAggregate:
    """Return the cumulative sum including the current row, preserving the value's type."""
    if isinstance(value, Exact):
        return RunningAggregate(value.stored(), _exact_sum)
    return RunningAggregate(value, F.sum)


def running_count() -> RunningAggregate:
    """Return the 1-based row number."""
    return running_sum(lit(1).cast("bigint"))


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum including the current row."""
    return RunningAggregate(value, F.max)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row. Wrap it in a struct to keep nulls."""
    return RunningAggregate(value, _last_non_null, includes_own_row=False)


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, with split points for hot keys.

    With no key columns, the whole table is ordered as a single hot key.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    hot_hashes: tuple[int, ...] = ()
    # Whether more than a slice's worth of rows tie on key and order, and so cannot be split.
    has_crowded_point: bool = False

    @classmethod
    def fit(cls, df: DataFrame, key: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Detect hot keys in ``df`` and compute their split points.

        Pass a cheap DataFrame with the same distribution as the rows to be scanned, such as their
        source log. Collected and broadcast data is bounded by the number of shares, which is
        ``spark.tallyhouse.hotKey.shares`` if set and otherwise the number of shuffle partitions.
        """
        spark = df.sparkSession
        unsplit = cls(tuple(key), tuple(order))
        num_shares = int(
            spark.conf.get(SHARES_SETTING, None) or shuffle_partitions(spark)
        )
        num_shares = min(num_shares, MAX_SHARES)
        min_rows = int(spark.conf.get(MIN_ROWS_SETTING, None) or MIN_ROWS)
        bucket = pmod(unsplit._key_hash(), BUCKETS_PER_SHARE * num_shares)
        bucket_counts = df.groupBy(bucket).count()
        total_rows, max_bucket_rows = (
            bucket_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        hot_threshold = max(min_rows, total_rows // num_shares)
        return (
            unsplit._cut(df, hot_threshold)
            if max_bucket_rows > hot_threshold
            else unsplit
        )

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    def apart(
        self, df: DataFrame, scan_func: Callable[["Timeline", DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``scan_func`` to hot and other keys separately, so only hot keys are materialized.

        The other keys use the same plan as they would without skew. If there are hot keys, ``df``
        is computed twice, each time with a filter on the key.
        """
        if not (self.is_cut and self.key):
            return scan_func(self, df)
        is_hot = self._key_hash().isin(*self.hot_hashes)
        unsplit = Timeline(self.key, self.order)
        return scan_func(unsplit, df.where(~is_hot)).unionByName(
            scan_func(self, df.where(is_hot))
        )

    def scan(
        self,
        df: DataFrame,
        *,
        within: Sequence[str] = (),
        backward: bool = False,
        seeds_from: DataFrame | None = None,
        **columns: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregate columns.

        :param within: additional partition columns, such as the stock within each user.
        :param backward: scan in reverse order, so that "previous" means "next".
        :param seeds_from: a cheap DataFrame for computing slice totals, to avoid materializing
            ``df``. It must have the same rows; duplicates are allowed unless a column is a sum.
        """
        partition_cols = [*self.key, *within]
        direction = desc if backward else asc
        order = [direction(name) for name in self.order]
        values = {name: agg.value for name, agg in columns.items()}
        if not self.is_cut:
            if within and self.key:
                # Partition by the key alone so later steps on that key avoid another shuffle.
                df = df.repartition(*self.key)
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            return _with_running_aggregates(df.withColumns(values), window, columns)

        if seeds_from is None:
            df = seeds_from = materialize(df)
        df, seeds_from = (
            self.with_slices(source.withColumns(values)) for source in (df, seeds_from)
        )
        slice_totals = (
            seeds_from.where(all_not_null("_last_slice"))
            .groupBy(*partition_cols, "_slice")
            .agg(
                *(self._total(df, name, agg, backward) for name, agg in columns.items())
            )
        )
        seeds = _with_running_aggregates(
            slice_totals,
            Window.partitionBy(*partition_cols).orderBy(direction("_slice")),
            {
                name: RunningAggregate(agg.value, agg.fold, False)
                for name, agg in columns.items()
            },
        )
        seeded = df.withColumn("_seed", lit(False)).unionByName(
            seeds.withColumn("_seed", lit(True)), allowMissingColumns=True
        )
        slice_window = Window.partitionBy(*partition_cols, "_slice").orderBy(
            desc("_seed"), *order
        )
        scanned = _with_running_aggregates(seeded, slice_window, columns).where(
            ~col("_seed")
        )
        return scanned.drop("_seed", "_slice", "_last_slice")

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` by binary search, and the key's ``_last_slice``; null for unsplit keys.

        Filter on ``_last_slice``. A predicate on ``_slice`` would be pushed down through the
        search, tripling in size at each step.
        """
        df = df.withColumns({"_key": self._key_hash(), "_place": struct(*self.order)})
        if self.key:
            df = df.join(broadcast(self.cuts), "_key", "left")
        else:
            df = df.withColumn("_cuts", self.cuts.select("_cuts").scalar())
        df = df.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate_slice = col("_slice") + (1 << bit)
            should_advance = get("_cuts", candidate_slice - 1) <= col("_place")
            df = df.withColumn(
                "_slice", when(should_advance, candidate_slice).otherwise(col("_slice"))
            )
        return df.withColumn("_last_slice", array_size("_cuts")).drop(
            "_key", "_place", "_cuts"
        )

    def _cut(self, df: DataFrame, hot_threshold: int) -> "Timeline":
        """Sample ``df`` to find split points for keys with about ``hot_threshold`` rows or more."""
        rows_per_slice = max(hot_threshold // SLICES_PER_SHARE, 1)
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_rank = row_number().over(Window.partitionBy("_key").orderBy("cut"))
        split_points = (
            df.select(*self.key, *self.order)
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .select(self._key_hash().alias("_key"), struct(*self.order).alias("cut"))
            .withColumn("place", sample_rank)
            .where(col("place") % samples_per_slice == 0)
            .groupBy("_key")
            .agg(
                sort_array(collect_list("cut")).alias("_cuts"),
                (size(collect_set("cut")) < count("*")).alias("crowded"),
            )
            .where(size("_cuts") >= SLICES_PER_SHARE)
            .toArrow()
        )
        if not split_points.num_rows:
            return self
        return replace(
            self,
            cuts=df.sparkSession.createDataFrame(split_points.drop_columns("crowded")),
            hot_hashes=tuple(split_points["_key"].to_pylist()),
            most_cuts=max(len(points) for points in split_points["_cuts"]),
            has_crowded_point=any(split_points["crowded"].to_pylist()),
        )

    def _key_hash(self) -> Column:
        return xxhash64(lit(0), *self.key)

    def _total(
        self, df: DataFrame, name: str, agg: RunningAggregate, backward: bool
    ) -> Column:
        """Return the aggregate expression for a slice's total, used to seed subsequent slices."""
        if agg.fold is _last_non_null:
            sort_key = when(col(name).isNotNull(), struct(*self.order))
            return (min_by if backward else max_by)(name, sort_key).alias(name)
        return agg.fold(name).cast(df.schema[name].dataType.simpleString()).alias(name)


def with_global_row_number(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Add a 1-based global row number in the given order, spreading large inputs across tasks."""
    df = materialize(df)
    return Timeline.fit(df, [], order).scan(
        df, seeds_from=df, **{name: running_count()}
    )


def _with_running_aggregates(
    df: DataFrame, window: WindowSpec, columns: dict[str, RunningAggregate]
) -> DataFrame:
    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.includes_own_row else -1
        )
        if agg.fold is _exact_sum:
            return _exact_sum(name, frame)
        return agg.fold(name).over(frame).cast(df.schema[name].dataType)

    return df.withColumns(
        {name: build_window_expr(name, agg) for name, agg in columns.items()}
    )
