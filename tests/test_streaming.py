"""Tests for streaming jobs across multiple micro-batches, restarts and failures."""

import os
from dataclasses import replace
from itertools import pairwise

import pytest

from tallyhouse.functions.clock import MINUTE, SECOND
from tallyhouse.model import CASH
from tallyhouse.sources.inputs import Inputs, InputStreams
from tallyhouse.streaming import steps
from tallyhouse.streaming.cutoff import CUTOFF_OPTIONS, CutoffAssetJob
from tallyhouse.streaming.job import StreamOptions
from tallyhouse.streaming.monitors import QuoteSilenceJob, TradeLegJob
from tallyhouse.streaming.positions import (
    PositionMessageJob,
    PositionValueJob,
    stream_position_retractions,
)
from tallyhouse.streaming.replays import merge_late_records
from tallyhouse.streaming.replication import MirrorJob, ReplicationJob
from tallyhouse.streaming.system import (
    AccountSystem,
    size_for_concurrent_jobs,
    wall_clock_account_jobs,
)
from tallyhouse.streaming.totals import (
    MarkedAssetJob,
    StandingInflowJob,
    StockHoldingsJob,
)
from tallyhouse.streaming.trends import CashTrendJob, stream_cash_trend
from tallyhouse.streaming.windows import (
    CashDebounceJob,
    LedgerThrottleJob,
    PositionDebounceJob,
    QuoteBarJob,
    QuoteThrottleJob,
    TradeFlowJob,
    stream_throttle_quotes,
)
from tests.awkward import CLOSES, MAX_DELAY, generate_edge_case_tables
from tests.building import (
    DELETE,
    timestamp_at,
    cash,
    ledger_entry,
    epoch_ms_at,
    position,
    quote,
    rows,
    trade,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql_definition

ALLOW_LATE_OPTIONS = StreamOptions(lateness_ms=(MAX_DELAY + 1) * SECOND)
ZERO_LATENESS_OPTIONS = StreamOptions(lateness_ms=0)
# Batch boundaries and their trailing watermarks both fall inside bursts of records.
BATCH_END_TIMES = (0, 79_202, 83_711, 86_405, 87_331, 2 * CLOSES)

SYSTEMS = [
    pytest.param(name, marks=pytest.mark.lengthy) for name in ("five_jobs", "four_jobs")
]
SINGLE_JOBS = {
    "mirror_source_tables": MirrorJob,
    "stream_cash_trend": CashTrendJob,
    "stream_debounce_cash": CashDebounceJob,
    "stream_debounce_positions": PositionDebounceJob,
    "stream_marked_assets": MarkedAssetJob,
    "stream_position_values": PositionValueJob,
    "stream_quote_bars": QuoteBarJob,
    "stream_quote_silences": QuoteSilenceJob,
    "stream_sliding_trade_flow": TradeFlowJob,
    "stream_standing_inflow": StandingInflowJob,
    "stream_stock_holdings": StockHoldingsJob,
    "stream_throttle_ledger": LedgerThrottleJob,
    "stream_throttle_quotes": QuoteThrottleJob,
    "stream_trade_legs": TradeLegJob,
}


@pytest.fixture(scope="module")
def spark(narrow_spark):
    return narrow_spark


def write_incremental_batches(input_dir):
    """Write the edge-case tables in batches by arrival time, yielding after each batch."""
    tables = generate_edge_case_tables(seed=2)
    for start, end in pairwise(BATCH_END_TIMES):
        batch_tables = {
            name: [row for row in table if start <= row["arrival"] < end]
            for name, table in tables.items()
        }
        yield write_tables(input_dir, **batch_tables)


class IncrementalJobRunner:
    """Write input batches for a streaming job, restarting the job for each batch."""

    def __init__(self, spark, base_dir, job_class, options=ZERO_LATENESS_OPTIONS):
        self.input_dir = base_dir / "in"
        self.job = lambda: job_class.over(
            spark, str(self.input_dir), str(base_dir / "out"), options
        )

    def deliver(self, **tables):
        write_tables(self.input_dir, **tables)
        self.job().catch_up()
        return self.job().result()


@pytest.mark.independent
def test_ticks_continue_for_idle_users_and_late_records_are_quarantined(
    spark, tmp_path
):
    runner = IncrementalJobRunner(spark, tmp_path, CashTrendJob)
    runner.deliver(cash_log=[cash(1, 10, 1, 5.0), cash(2, 20, 2, 1.0)])
    trend_df = runner.deliver(
        cash_log=[cash(3, 140, 2, 2.0), cash(4, 5, 1, 9.0), cash(5, 141, 2, 3.0)]
    )
    assert rows(trend_df.where("uid = 1"), "ts", "cash_value") == [
        (epoch_ms_at(t), 5) for t in (10, 60, 120)
    ]
    assert rows(runner.job().late_records(), "uid", "seq") == [(1, 4)]


@pytest.mark.independent
def test_record_beyond_allowed_lateness_is_stored_and_can_be_merged(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, QuoteThrottleJob)
    runner.deliver(quote_log=[quote(1, 3600, "A", 5.0)])
    assert rows(runner.deliver(quote_log=[quote(2, 0, "A", 4.0)])) == []
    assert rows(runner.job().late_records(), "seq", "ts") == [(2, 0)]

    def create_jobs(output_dir):
        return [
            QuoteThrottleJob.over(
                spark, str(runner.input_dir), output_dir, ZERO_LATENESS_OPTIONS
            )
        ]

    merge_late_records(spark, str(tmp_path / "out"), create_jobs)
    resumed_df = runner.deliver(quote_log=[quote(3, 3700, "A", 6.0)])
    assert rows(resumed_df, "ts", "price") == [(30, 4), (3630, 5)]
    assert rows(runner.job().late_records()) == []


@pytest.mark.independent
def test_late_records_are_included_when_allowed_lateness_is_unset(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, QuoteThrottleJob, StreamOptions())
    runner.deliver(quote_log=[quote(1, 3600, "A", 5.0)])
    write_tables(runner.input_dir, quote_log=[quote(2, 0, "A", 4.0)])
    with pytest.raises(ValueError, match="needs an allowed lateness"):
        runner.job().start()
    assert rows(runner.job().finish(), "ts", "price") == [(30, 4), (3630, 5)]


@pytest.mark.independent
def test_small_batch_updates_state_only_for_its_own_keys(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, StandingInflowJob, StreamOptions(state_buckets=200)
    )
    runner.deliver(
        ledger_log=[ledger_entry(1, 0, uid, uid, 1.0) for uid in range(3000)]
    )
    write_tables(runner.input_dir, ledger_log=[ledger_entry(2, 1, 7, 7, 5.0)])
    operators = runner.job().catch_up().lastProgress.stateOperators
    assert sorted((op.numRowsUpdated, op.numRowsTotal) for op in operators) == [
        (1, 200),
        (1, 3000),
    ]


def test_multi_file_replay_evicts_state(spark, tmp_path, monkeypatch):
    for start in range(0, 3000, 200):
        times = [seq - 100 * (seq % 50 == 0) for seq in range(start, start + 200)]
        write_tables(
            tmp_path,
            quote_log=[
                quote(*seq_and_time, "A", 1.0)
                for seq_and_time in enumerate(times, start)
            ],
        )
    queries = []
    original_catch_up = QuoteThrottleJob.catch_up

    def catch_up_and_capture_query(job):
        queries.append(original_catch_up(job))
        return queries[-1]

    monkeypatch.setattr(QuoteThrottleJob, "catch_up", catch_up_and_capture_query)
    throttled_df = stream_throttle_quotes(
        spark, str(tmp_path), options=StreamOptions(files_per_batch=2)
    )
    assert_same_rows(
        throttled_df, run_sql_definition("stream_throttle_quotes", tmp_path)
    )
    batches = [batch for query in queries for batch in query.recentProgress]
    assert (
        0
        < max(op.numRowsTotal for batch in batches for op in batch.stateOperators)
        < 1000
    )


@pytest.mark.parametrize("job", [stream_cash_trend, stream_throttle_quotes])
@pytest.mark.independent
def test_replay_includes_files_arriving_in_reverse_event_time_order(
    spark, tmp_path, job
):
    for seq, seconds in enumerate((900_000, 4000, 0)):
        cash_record = cash(seq, seconds, 1, 1.0)
        quote_record = quote(seq, seconds, "A", 1.0)
        write_tables(tmp_path, cash_log=[cash_record], quote_log=[quote_record])
    options = StreamOptions(files_per_batch=1)
    assert_same_rows(
        job(spark, str(tmp_path), options=options),
        run_sql_definition(job.__name__, tmp_path),
    )


@pytest.mark.independent
def test_window_is_appended_once_event_time_passes_its_end(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, QuoteThrottleJob)
    closed_windows_df = runner.deliver(
        quote_log=[quote(1, 1, "A", 5.0), quote(2, 31, "A", 6.0)]
    )
    assert rows(closed_windows_df, "ts", "price") == [(30, 5)]


@pytest.mark.independent
def test_quote_gap_is_reported_while_open_and_updated_by_next_quote(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, QuoteSilenceJob)
    other_quotes = [quote(seconds, seconds, "B", 1.0) for seconds in (200, 400, 401)]
    assert rows(runner.deliver(quote_log=[quote(1, 0, "A", 5.0), *other_quotes])) == [
        ("A", 0, 5, None, 400_000)
    ]
    gaps_df = runner.deliver(
        quote_log=[quote(2, 450, "A", 6.0), quote(451, 451, "B", 1.0)]
    )
    assert rows(gaps_df) == [("A", 0, 5, 450, 450_000)]


@pytest.mark.independent
def test_trade_without_legs_is_reported_after_timeout(spark, tmp_path):
    leg_status_df = IncrementalJobRunner(spark, tmp_path, TradeLegJob).deliver(
        trade_journal=[trade(1, 0, 1, "A", 1.0), trade(2, 6, 2, "A", 1.0)],
        cash_log=[cash(1, 6, 2, 1.0)],
        position_log=[position(1, 6, 2, "A", 1.0)],
    )
    assert rows(leg_status_df) == [(1, 1, None, None, "neither")]


@pytest.mark.independent
def test_quote_only_batch_revalues_positions(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, MarkedAssetJob)
    runner.deliver(
        position_log=[position(1, 0, 1, "A", 2.0)], quote_log=[quote(5, 0, "A", 10.0)]
    )
    assert rows(runner.deliver(quote_log=[quote(6, 1, "A", 11.0)])) == [(1, 0, 22, 22)]
    assert rows(runner.deliver(quote_log=[quote(4, 2, "A", 1.0)])) == [(1, 0, 22, 22)]


@pytest.mark.independent
def test_inflow_reflects_ledger_entry_reassignment_and_deletion(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, StandingInflowJob)
    assert rows(runner.deliver(ledger_log=[ledger_entry(1, 0, 7, 1, 0.1)])) == [
        (1, 1, 0.1)
    ]
    assert rows(runner.deliver(ledger_log=[ledger_entry(2, 1, 7, 2, 0.3)])) == [
        (2, 1, 0.3)
    ]
    assert rows(runner.deliver(ledger_log=[ledger_entry(4, 2, 7, DELETE)])) == []
    assert rows(runner.deliver(ledger_log=[ledger_entry(3, 3, 7, 1, 9.0)])) == []


@pytest.mark.independent
def test_adds_and_retractions_stay_balanced_for_out_of_order_records(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PositionMessageJob)
    runner.deliver(position_log=[position(2, 0, 1, "A", 20.0)])
    next_batch = [position(seq, seq, 1, "A", 10.0 * seq) for seq in (1, 2, 3)]
    messages = rows(
        runner.deliver(position_log=next_batch), "cause_seq", "is_add", "quantity"
    )
    assert messages == [(2, True, 20), (3, False, 20), (3, True, 30)]


@pytest.mark.independent
def test_adds_and_retractions_net_to_holdings_across_restarts(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, PositionMessageJob)
    records = generate_edge_case_tables(seed=2)["position_log"]
    for offset in range(3):
        messages_df = runner.deliver(position_log=records[offset::3])
    signed_df = messages_df.selectExpr(
        "uid", "stock_id", "seq", "quantity", "if(is_add, 1, -1) AS sign"
    )
    net_df = (
        signed_df.groupBy(signed_df.columns[:-1]).sum("sign").where("`sum(sign)` != 0")
    )
    expected_holdings = run_sql_definition("position_table", runner.input_dir).select(
        signed_df.columns[:-1]
    )
    assert_same_rows(net_df.drop("sum(sign)"), expected_holdings)
    assert set(rows(net_df, "sum(sign)")) == {(1,)}


@pytest.mark.independent
def test_cutoff_job_does_not_wait_for_idle_sources_and_counts_late_records(
    spark, tmp_path
):
    runner = IncrementalJobRunner(spark, tmp_path, CutoffAssetJob, CUTOFF_OPTIONS)
    columns = ("uid", "total_value", "late_records", "late_quotes")
    first_df = runner.deliver(
        cash_log=[cash(1, 0, 1, 5.0), *(cash(seq, 60, 2, 7.0) for seq in (2, 3, 4))],
        position_log=[position(1, 50, 2, "A", 2.0)],
    )
    assert rows(first_df, *columns) == [(1, 5, 0, 0), (2, 7, 0, 0)]
    second_df = runner.deliver(
        cash_log=[cash(5, 49, 1, 6.0), cash(6, 50, 3, 8.0)],
        quote_log=[quote(1, 60, "A", 10.0), quote(2, 3, "A", 1.0)],
    )
    assert rows(second_df, *columns) == [(1, 5, 1, 1), (2, 27, 0, 1), (3, 8, 0, 1)]


@pytest.mark.independent
def test_future_dated_records_do_not_make_on_time_records_late(spark, tmp_path):
    runner = IncrementalJobRunner(spark, tmp_path, CutoffAssetJob, CUTOFF_OPTIONS)
    runner.deliver(
        cash_log=[cash(1, 0, 1, 5.0), cash(2, 86_400, 1, 6.0)],
        quote_log=[quote(1, 86_400, "A", 1.0)],
    )
    assets_df = runner.deliver(cash_log=[cash(3, 20, 1, 7.0), cash(4, 21, 2, 8.0)])
    assert rows(assets_df, "uid", "total_value", "late_records") == [
        (1, 7, 0),
        (2, 8, 0),
    ]


@pytest.mark.independent
def test_replicated_keys_stay_in_one_partition_and_invalid_events_have_a_reason(
    spark, awkward_dir
):
    job = ReplicationJob.over(spark, str(awkward_dir))
    valid_count = job.finish().count()
    key_partitions = set(
        rows(job.topic(CASH).records.read(), "record_key", "log_partition")
    )
    assert len(key_partitions) == len(dict(key_partitions))
    reasons = rows(job.invalid_events(), "reason")
    assert set(reasons) == {
        ("unknown_table",),
        ("unknown_op",),
        ("missing_row",),
        ("null_key",),
    }
    assert (
        valid_count + len(reasons)
        == run_sql_definition("interpreted_events", awkward_dir).num_rows
    )


@pytest.mark.independent
def test_mirror_batch_processing_is_idempotent(spark, awkward_dir):
    job = MirrorJob.over(spark, str(awkward_dir))
    events_df = Inputs(spark, str(awkward_dir)).table("change_feed")
    for batch_id, batch_df in (
        (0, events_df),
        (0, events_df),
        (1, events_df.where("seq < 600")),
    ):
        job.process(batch_df, batch_id)
    assert job.store().commits == 2
    assert_same_rows(
        job.result(), run_sql_definition("mirror_source_tables", awkward_dir)
    )


@pytest.mark.independent
def test_rejects_existing_tables_without_checkpoint(spark, awkward_dir, tmp_path):
    job = MirrorJob.over(spark, str(awkward_dir), str(tmp_path))
    job.store().commit()
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.catch_up()


@pytest.mark.lengthy
@pytest.mark.independent
def test_wall_clock_mode_closes_windows_and_emits_ticks_with_idle_inputs(
    spark, tmp_path
):
    write_tables(
        tmp_path,
        cash_log=[cash(1, 0, 1, 50.0), cash(2, 9000, 1, 100.0)],
        position_log=[position(1, 0, 1, "A", 2.0)],
        quote_log=[quote(1, 0, "A", 10.0)],
        ledger_log=[ledger_entry(1, 0, 1, 1, 30.0)],
    )
    output_dir = str(tmp_path / "out")
    (account,) = wall_clock_account_jobs(spark, str(tmp_path), output_dir).collect()
    assert (account.total_value, account.profit_value) == (120, 90)
    assert account.asset_ts.timestamp() * SECOND > epoch_ms_at(9000) + MINUTE
    system = AccountSystem(InputStreams(spark, str(tmp_path)), output_dir)
    for trend, last_value in ((system.asset_trend, 120), (system.profit_trend, 90)):
        points = rows(trend.result().drop("uid"))
        ticks = [(ts_ms, value) for ts_ms, value in points[1:] if ts_ms % MINUTE == 0]
        assert ticks[-1][1] == last_value
        assert all(
            later[0] - earlier[0] == MINUTE for earlier, later in pairwise(ticks)
        )


@pytest.mark.independent
def test_wall_clock_mode_ignores_redelivered_records(spark, tmp_path):
    runner = IncrementalJobRunner(
        spark, tmp_path, CashTrendJob, replace(ZERO_LATENESS_OPTIONS, wall_clock=True)
    )
    runner.deliver(cash_log=[cash(1, 0, 1, 5.0), cash(2, 0, 1, 6.0)])
    runner.deliver(cash_log=[cash(1, 0, 1, 5.0)])
    assert set(rows(runner.job().finish(), "cash_value")) == {(6,)}


@pytest.mark.independent
def test_event_time_job_rejects_wall_clock_mode(spark, awkward_dir):
    with pytest.raises(ValueError, match="wall clock"):
        QuoteBarJob.over(
            spark, str(awkward_dir), options=StreamOptions(wall_clock=True)
        )


@pytest.mark.independent
def test_includes_records_at_or_before_unix_epoch(spark, tmp_path):
    epoch = -epoch_ms_at(0) // SECOND
    write_tables(
        tmp_path, quote_log=[quote(1, epoch - 31, "A", 1.0), quote(2, epoch, "A", 2.0)]
    )
    throttled_df = stream_throttle_quotes(spark, str(tmp_path))
    assert rows(throttled_df, "ts", "price") == [(epoch - 30, 1), (epoch + 30, 2)]


def track_input_row_count(spark, monkeypatch, step_name):
    """Patch a stateful step and return an accumulator that counts its input rows."""
    original_step = getattr(steps, step_name)
    row_count = spark.sparkContext.accumulator(0)

    def count_and_run_step(bucket, input_rows, **options):
        row_count.add(len(input_rows))
        return original_step(bucket, input_rows, **options)

    monkeypatch.setattr(steps, step_name, count_and_run_step)
    return row_count


def generate_hot_stock_tables(step_seconds=1):
    """Generate 1,000 quotes and two positions for one stock.

    Each quote's price equals its time offset in seconds.
    """
    return {
        "quote_log": [
            quote(n, n * step_seconds, "A", 1.0 * n * step_seconds) for n in range(1000)
        ],
        "position_log": [
            position(1, 100.5, 1, "A", 2.0),
            position(2, 950, 2, "A", 1.0),
        ],
    }


def test_cutoff_job_sends_only_required_quotes_for_revaluation(
    spark, tmp_path, monkeypatch
):
    row_count = track_input_row_count(spark, monkeypatch, "revalue")
    tables = generate_hot_stock_tables()
    runner = IncrementalJobRunner(spark, tmp_path, CutoffAssetJob, CUTOFF_OPTIONS)
    runner.deliver(position_log=[tables["position_log"].pop(0)])
    assert rows(runner.deliver(**tables), "uid", "total_value") == [(1, 200), (2, 950)]
    assert 0 < row_count.value < 20


def test_only_latest_quote_is_sent_for_revaluation(spark, tmp_path, monkeypatch):
    row_count = track_input_row_count(spark, monkeypatch, "revalue")
    tables = generate_hot_stock_tables()
    runner = IncrementalJobRunner(spark, tmp_path, MarkedAssetJob)
    quotes = tables.pop("quote_log")
    for offset in range(4):
        write_tables(runner.input_dir, quote_log=quotes[offset::4])
    assert rows(runner.deliver(**tables), "uid", "total_value") == [(1, 1998), (2, 999)]
    assert row_count.value == 4


def test_only_required_quotes_are_sent_to_price_position_changes(
    spark, tmp_path, monkeypatch
):
    row_count = track_input_row_count(spark, monkeypatch, "price_changes")
    values_df = PositionValueJob.over(
        spark, str(write_tables(tmp_path, **generate_hot_stock_tables()))
    ).finish()
    assert rows(values_df, "uid", "position_value") == [(1, 200), (2, 950)]
    assert 0 < row_count.value < 20


@pytest.mark.independent
def test_buffered_quotes_use_at_most_one_state_row_per_bucket(spark, tmp_path):
    write_tables(tmp_path, quote_log=2 * generate_hot_stock_tables()["quote_log"])
    job = QuoteBarJob.over(spark, str(tmp_path))
    operators = job.catch_up().lastProgress.stateOperators
    assert max(op.numRowsTotal for op in operators) <= job.buckets
    assert rows(job.finish())[:2] == [
        ("A", 0, 1, 59, 1, 59, 59),
        ("A", 60, 60, 119, 60, 119, 60),
    ]


@pytest.mark.parametrize(("overlap", "files_per_batch"), [(1, 2), (9000, None)])
def test_files_with_overlapping_time_ranges_are_replayed_in_one_batch(
    spark, tmp_path, monkeypatch, overlap, files_per_batch
):
    for n in range(6):
        quotes = [
            quote(seconds, seconds, "A", 1.0)
            for seconds in (100 * n, 100 * n + overlap)
        ]
        write_tables(tmp_path, quote_log=quotes)
        os.utime(max((tmp_path / "quote_log.parquet").iterdir()), (n, n))
    monkeypatch.setattr(
        QuoteThrottleJob, "finish", lambda job: job.options.files_per_batch
    )
    assert stream_throttle_quotes(spark, str(tmp_path)) == files_per_batch


def test_bucket_count_scales_with_input_size_for_non_windowed_jobs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.replays.RECORDS_PER_BUCKET", 5)
    monkeypatch.setattr(PositionMessageJob, "finish", lambda job: job.buckets)
    write_tables(
        tmp_path, position_log=[position(1, 0, uid, "A", 1.0) for uid in range(100)]
    )
    assert stream_position_retractions(spark, str(tmp_path)) == 20


@pytest.mark.independent
def test_concurrent_jobs_commit_few_state_files_despite_high_shuffle_partitions(
    spark, tmp_path
):
    write_tables(tmp_path, cash_log=[cash(1, 0, 1, 5.0)])
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    cores = spark.sparkContext.defaultParallelism
    options = size_for_concurrent_jobs(
        Inputs(spark, str(tmp_path)), ZERO_LATENESS_OPTIONS, n_jobs=cores
    )
    job = CashTrendJob.over(spark, str(tmp_path), str(tmp_path / "out"), options)
    operators = job.catch_up().lastProgress.stateOperators
    assert {op.numShufflePartitions for op in operators} == {1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    committed_files = {path.name for path in (tmp_path / "out").rglob("*1.changelog*")}
    assert committed_files == {"1.changelog", ".1.changelog.crc"}
