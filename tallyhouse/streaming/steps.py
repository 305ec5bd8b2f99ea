"""Per-bucket stateful steps that Spark's streaming aggregations cannot express.

The steps track each key's latest value; windows, sessions and sums are left to Spark. A *balance*
is a user's ``quantity`` of an ``item`` (``CASH`` or a stock), and a quote is an item's ``price``.
A row is *due* once the watermark has reached its timestamp.

The module is pickled by value with its tasks, so executors do not need the package installed.
"""

import sys
from collections.abc import Sequence
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from tallyhouse.streaming.state import Bucket

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CASH = ""
BALANCE = ["uid", "item"]
BY_TIME = ["ts", "seq"]
BROADCAST_LANE = -1
# Enough decimal precision to sum any doubles without rounding.
_DIGITS = 400


def newest(
    rows: pd.DataFrame, key: Sequence[str], order: Sequence[str] = ("seq",)
) -> pd.DataFrame:
    """Return the latest row per key by ``order``, keeping the first occurrence on ties."""
    return rows.sort_values(
        list(order), ascending=False, kind="stable"
    ).drop_duplicates(list(key))


def replace_records(
    bucket: Bucket, records: pd.DataFrame, key: list[str]
) -> pd.DataFrame:
    """Upsert records into state and return each input key's stored record and any newer one.

    ``is_stored`` flags the previously stored record and ``is_current`` flags the latest.
    """
    stored = bucket.kept("records", records)
    rows = _concat_frames(
        stored.assign(is_stored=True), newest(records, key).assign(is_stored=False)
    )
    rows["is_current"] = rows.index.isin(newest(rows, key).index)
    bucket.keep("records", rows.loc[rows.is_current, records.columns])
    return rows[
        np.where(rows.is_stored, rows.duplicated(key, keep=False), rows.is_current)
    ]


def with_replaced_amounts(
    bucket: Bucket, changes: pd.DataFrame, key: list[str]
) -> pd.DataFrame:
    """Add a ``replaced`` column holding the key's previous ``amount``, if any."""
    changes = changes.sort_values(BY_TIME)
    amounts = changes[[*key, "amount"]]
    amounts = _concat_frames(bucket.kept("amounts", amounts), amounts)
    bucket.keep("amounts", amounts.drop_duplicates(key, keep="last"))
    prev_amounts = amounts.groupby(key).amount.shift().to_numpy()
    return changes.assign(replaced=prev_amounts[len(amounts) - len(changes) :])


def throttle_amounts(
    bucket: Bucket, arrived: pd.DataFrame, window: list[str], key: list[str]
) -> pd.DataFrame:
    """Apply :func:`with_replaced_amounts` to the latest change in each closed window."""
    return with_replaced_amounts(
        bucket, newest(_buffer_until_watermark(bucket, arrived, "ts"), window), key
    )


def accumulate_totals(
    bucket: Bucket, deltas: pd.DataFrame, names: list[str]
) -> pd.DataFrame:
    """Compute exact running totals per user from ``<name>_fine`` and ``<name>_vast`` deltas."""
    deltas = deltas.sort_values(["uid", "ts"])
    totals = bucket.kept("totals", deltas[["uid"]].assign(**dict.fromkeys(names, "0")))
    users, starts, counts = np.unique(deltas.uid, return_index=True, return_counts=True)
    closing = totals.set_index("uid").reindex(users, fill_value="0")
    with localcontext(prec=_DIGITS):
        for name in names:
            exact_deltas = (
                deltas[f"{name}_fine"].to_numpy()
                + deltas[f"{name}_vast"].map(Decimal).to_numpy()
            )
            running = exact_deltas.cumsum()
            opening = closing[name].map(Decimal).to_numpy()
            running += np.repeat(
                opening + exact_deltas[starts] - running[starts], counts
            )
            deltas[name] = running.astype(float)
            closing[name] = running[starts + counts - 1].astype(str)
    bucket.keep(
        "totals", _concat_frames(totals[~totals.uid.isin(users)], closing.reset_index())
    )
    return deltas


def compact_balances(
    bucket: Bucket, arrived: pd.DataFrame, gap_ms: int, context_ms: int
) -> pd.DataFrame:
    """Buffer balance records until due, then compact upserts per ``gap_ms`` tumbling window.

    A bucket holds only one range of a balance's records. Whether a delete takes effect depends on
    the preceding record, so every possible predecessor of a delete is also emitted, flagged with
    ``is_context``.
    """
    arrived = arrived[arrived.ts > bucket.watermark].assign(is_waiting=True)
    buffered = bucket.kept("records", arrived)
    records = (
        _concat_frames(buffered, arrived)
        .drop_duplicates([*BALANCE, "seq"])
        .sort_values("seq")
    )
    is_due = records.is_waiting & (records.ts <= bucket.watermark)
    is_expired = records.ts <= bucket.watermark - context_ms
    records["is_waiting"] &= ~is_due
    bucket.keep("records", records[~is_expired & (not bucket.has_ended)])
    bucket.wake_at((records.ts + context_ms * ~records.is_waiting)[~is_expired])

    balance_id = records.groupby(BALANCE).ngroup()
    precedes_delete = (
        (is_due & records.is_delete).groupby(balance_id).shift(-1, fill_value=False)
    )
    is_new_latest = ~balance_id.duplicated(keep="last") & (
        records.index >= len(buffered)
    )
    is_last_expired = is_expired & ~balance_id.where(is_expired).duplicated(keep="last")
    context = records[precedes_delete | is_new_latest | is_last_expired]

    due = records[is_due]
    window_keys = [
        balance_id[is_due],
        due.ts // gap_ms,
        due.is_delete,
        due.seq * due.is_delete,
    ]
    windows = due.groupby(window_keys)
    merged = due.assign(
        first_ts=windows.ts.transform("min"), ts=windows.ts.transform("max")
    )
    return _concat_frames(
        merged[windows.cumcount(ascending=False) == 0].assign(is_context=False),
        context.assign(first_ts=context.ts, is_context=True),
    )


def route_arrivals(bucket: Bucket, rows: pd.DataFrame) -> pd.DataFrame:
    """Emit the latest record per balance and the quotes :func:`revalue` needs to price them.

    A lookup stays pending until this bucket sees a quote for its item, as the balance may still
    be unpriced.
    """
    quotes = rows[rows.price.notna()]
    balances = newest(rows[rows.price.isna()], BALANCE)
    lookups = balances.loc[balances["item"] != CASH, [*BALANCE, *BY_TIME, "lane"]]
    lookups = newest(_concat_frames(bucket.kept("asks", lookups), lookups), BALANCE)
    bucket.keep("asks", lookups[~lookups["item"].isin(quotes["item"])])
    return _concat_frames(balances, _route_quotes(quotes, lookups))


def route_when_due(bucket: Bucket, arrived: pd.DataFrame) -> pd.DataFrame:
    """Buffer balances and quotes until due, then emit deduplicated balances and their quotes."""
    due = _buffer_until_watermark(bucket, arrived, "ts")
    balances = due[due.price.isna()].drop_duplicates([*BALANCE, *BY_TIME])
    return _concat_frames(balances, _route_quotes(due[due.price.notna()], balances))


def throttle_and_route(bucket: Bucket, rows: pd.DataFrame, gap_ms: int) -> pd.DataFrame:
    """Emit balances and the quotes that may price them, throttled to the latest per closed window.

    A balance is priced when its session closes, so its quote is looked up at ``ts + gap_ms``.
    """
    quotes = rows[rows.price.notna()]
    balances = rows[rows.price.isna()]
    lookups = balances.loc[
        (balances["item"] != CASH) & ~balances.is_context, ["item", "ts", "lane"]
    ]
    lookups = _concat_frames(
        bucket.kept("asks", lookups), lookups.assign(ts=lookups.ts + gap_ms)
    )
    bucket.keep("asks", lookups[lookups.ts > bucket.watermark])
    bucket.wake_at(lookups.ts[lookups.ts > bucket.watermark])
    return _concat_frames(
        balances,
        _route_quotes(
            newest(_buffer_until_watermark(bucket, quotes, "ts"), ["item", "ts"]),
            lookups,
        ),
    )


def debounce_and_value(
    bucket: Bucket, rows: pd.DataFrame, gap_ms: int, context_ms: int
) -> pd.DataFrame:
    """Return each balance's new ``amount`` and ``replaced`` amount at the end of each session."""
    is_quote = rows.price.notna()
    changes = _drop_redundant_deletes(bucket, rows[~is_quote], context_ms)
    priced = price_changes(
        bucket, _concat_frames(_debounce(bucket, changes, gap_ms), rows[is_quote])
    )
    return with_replaced_amounts(
        bucket, priced.assign(amount=priced.quantity * priced.price), BALANCE
    )


def price_changes(bucket: Bucket, rows: pd.DataFrame) -> pd.DataFrame:
    """Set the ``price`` of due balances with an as-of join to the due quotes in ``rows``.

    Until an item's first quote arrives, only each user's latest change is buffered. It is then
    emitted with that quote's timestamp.
    """
    is_quote = rows.price.notna()
    quotes = rows.loc[is_quote, ["item", "price", *BY_TIME]]
    quotes = _concat_frames(bucket.kept("quotes", quotes), quotes).sort_values(BY_TIME)
    bucket.keep("quotes", quotes.drop_duplicates("item", keep="last"))

    changes = _price_as_of(
        _concat_frames(bucket.kept("waiting", rows), rows[~is_quote]), quotes
    )
    unpriced = newest(changes[changes.price.isna()], BALANCE)
    first_quotes = quotes.drop_duplicates("item")
    bucket.keep("waiting", unpriced[~unpriced["item"].isin(first_quotes["item"])])
    newly_priced = unpriced.drop(columns=["price", "ts"]).merge(
        first_quotes[["item", "price", "ts"]]
    )
    return _concat_frames(changes[changes.price.notna()], newly_priced)


def revalue(bucket: Bucket, rows: pd.DataFrame, at_market: bool) -> pd.DataFrame:
    """Return ``amount`` and ``replaced`` for each affected balance. Rows may be out of order.

    :param at_market: if true, every quote marks its item's balances to market. Otherwise a balance
        keeps the price as of its timestamp, or the first later price if no earlier one is known.
    """
    is_quote = rows.price.notna()
    quotes = _concat_frames(bucket.kept("quotes", rows), rows[is_quote]).sort_values(
        BY_TIME
    )
    bucket.keep("quotes", latest_quotes := newest(quotes, ["item"]))

    changes = rows[~is_quote].assign(replaced=np.nan)
    stored = bucket.kept("balances", changes)
    balances = _concat_frames(stored.assign(is_new=False), changes.assign(is_new=True))
    balances["replaced"] = balances.groupby(BALANCE).replaced.transform("first")
    balances = _price_as_of(
        newest(balances, BALANCE), quotes.iloc[:0] if at_market else quotes
    )
    fallback = (
        (latest_quotes if at_market else quotes.drop_duplicates("item"))
        .set_index("item")
        .price
    )
    valuation = balances.quantity * balances.price.fillna(
        balances["item"].map(fallback)
    )
    is_final = ~balances.is_new & balances.replaced.notna() & (not at_market)
    balances["amount"] = balances.replaced.where(is_final, valuation)
    bucket.keep("balances", balances.assign(replaced=balances.amount)[changes.columns])
    has_changed = balances.amount.notna() & (balances.amount != balances.replaced)
    return balances[balances.is_new | has_changed]


def close_bars(bucket: Bucket, quotes: pd.DataFrame, length_ms: int) -> pd.DataFrame:
    """Buffer quotes until their window closes, then deduplicate and build OHLC bars per stock."""
    due = _buffer_until_watermark(
        bucket, quotes.assign(end=(quotes.ts // length_ms + 1) * length_ms), "end"
    )
    windows = (
        due.drop_duplicates()
        .sort_values(BY_TIME)
        .groupby(["stock_id", "end"], dropna=False)
    )
    bars = windows.price.agg(
        open_price="first",
        high_price="max",
        low_price="min",
        close_price="last",
        quotes="size",
    ).reset_index()
    return bars.assign(minute_start=bars.end - length_ms)


def recall(
    bucket: Bucket, rows: pd.DataFrame, key: str, order: str, are_due: bool = True
) -> pd.DataFrame:
    """Emit due rows and, as the watermark advances, each key's stored row flagged ``is_memory``.

    The stored row is the key's latest by ``order``, with its minimum ``first_ts``. ``until`` is the
    watermark or, once the input has ended, the maximum ``last_ts`` of the null-key rows that are
    broadcast to all buckets.

    :param are_due: if false, buffer rows until due and emit only the latest per key and ``ts``.
    """
    max_event_time = rows.loc[rows[key].isna(), ["last_ts"]]
    max_event_time = _concat_frames(
        bucket.kept("horizon", max_event_time), max_event_time
    ).nlargest(1, "last_ts")
    bucket.keep("horizon", max_event_time)
    due = rows[rows[key].notna()].infer_objects()
    if not are_due:
        due = newest(_buffer_until_watermark(bucket, due, "ts"), [key, "ts"], [order])
    stored = bucket.kept("memory", due)
    combined = _concat_frames(
        stored.assign(is_memory=True), due.assign(is_memory=False)
    )
    with_first_ts = combined.assign(
        first_ts=combined.groupby(key).first_ts.transform("min")
    )
    bucket.keep("memory", newest(with_first_ts, [key], [order])[due.columns])
    bucket.wake_at(combined.ts)
    until = max_event_time.last_ts.max() if bucket.has_ended else bucket.watermark
    return combined.assign(until=until, has_ended=bucket.has_ended)


def overdue(bucket: Bucket, arrived: pd.DataFrame) -> pd.DataFrame:
    """Return late records: those at or behind the watermark on arrival."""
    return arrived[arrived.ts <= bucket.watermark]


def look_ahead(bucket: Bucket, arrived: pd.DataFrame, reach_ms: int) -> pd.DataFrame:
    """Emit each ``is_subject`` row after ``reach_ms``, along with the non-subject rows since."""
    rows = _concat_frames(
        bucket.kept("rows", arrived), arrived[arrived.ts > bucket.watermark]
    )
    is_expired = rows.ts + reach_ms <= bucket.watermark
    is_due = is_expired | (~rows.is_subject & (rows.ts <= bucket.watermark))
    bucket.keep("rows", rows[~is_expired])
    bucket.wake_at(rows.ts[~is_expired])
    return rows[is_due]


def measure_lag(
    bucket: Bucket, arrived: pd.DataFrame, log: list[str], witnesses: int
) -> pd.DataFrame:
    """Add ``lag_ms``: the lag behind the median ``ts`` of the previous ``witnesses`` offsets."""
    offsets = arrived[[*log, "seq", "ts"]]
    offsets = (
        _concat_frames(bucket.kept("offsets", offsets), offsets)
        .groupby([*log, "seq"])
        .max()
    )
    bucket.keep("offsets", offsets.groupby(log).tail(witnesses).reset_index())
    prev_ts = np.sort(
        [offsets.ts.groupby(log).shift(i + 1) for i in range(witnesses)], axis=0
    )
    median_idx = (np.isfinite(prev_ts).sum(axis=0) - 1) // 2
    median_ts = pd.Series(
        prev_ts[median_idx, np.arange(len(offsets))], offsets.index, name="clock"
    )
    joined = arrived.join(median_ts, on=[*log, "seq"])
    return arrived.assign(lag_ms=(joined.clock - joined.ts).fillna(0).astype(np.int64))


def _drop_redundant_deletes(
    bucket: Bucket, rows: pd.DataFrame, context_ms: int
) -> pd.DataFrame:
    """Drop context rows, and deletes that have no preceding record or follow another delete."""
    seen = rows[[*BALANCE, "seq", "ts", "is_delete"]]
    seen = _concat_frames(bucket.kept("seen", seen), seen).drop_duplicates(
        [*BALANCE, "seq"]
    )
    seen = seen.sort_values("seq")
    is_recent = seen.ts > bucket.watermark - context_ms
    bucket.keep(
        "seen", _concat_frames(seen[is_recent], newest(seen[~is_recent], BALANCE))
    )
    is_redundant = seen.is_delete & seen.groupby(BALANCE).is_delete.shift(
        fill_value=True
    )
    return rows[~rows.is_context].merge(seen.loc[~is_redundant, [*BALANCE, "seq"]])


def _debounce(bucket: Bucket, cells: pd.DataFrame, gap_ms: int) -> pd.DataFrame:
    """Return each closed session's highest-seq row, with ``ts`` and ``seq`` set to its end time."""
    cells = _concat_frames(bucket.kept("bursts", cells), cells).sort_values(
        [*BALANCE, "first_ts"]
    )
    balance_id = cells.groupby(BALANCE).ngroup()
    prev_max_ts = cells.ts.groupby(balance_id).cummax().groupby(balance_id).shift()
    session_id = (~(cells.first_ts - prev_max_ts <= gap_ms)).cumsum()
    grouped = cells.groupby(session_id)
    with_bounds = cells.assign(
        first_ts=grouped.first_ts.transform("min"), ts=grouped.ts.transform("max")
    )
    sessions = with_bounds.loc[grouped.seq.idxmax()]
    end_ts = sessions.ts + gap_ms
    bucket.keep("bursts", sessions[end_ts > bucket.watermark])
    bucket.wake_at(end_ts[end_ts > bucket.watermark])
    return sessions.assign(ts=end_ts, seq=end_ts)[end_ts <= bucket.watermark]


def _buffer_until_watermark(
    bucket: Bucket, arrived: pd.DataFrame, time_col: str
) -> pd.DataFrame:
    """Drop late rows, buffer the rest, and emit them once the watermark reaches ``time_col``."""
    rows = _concat_frames(
        bucket.kept("held", arrived), arrived[arrived.ts > bucket.watermark]
    )
    is_due = rows[time_col] <= bucket.watermark
    bucket.keep("held", rows[~is_due])
    bucket.wake_at(rows[time_col][~is_due])
    return rows[is_due]


def _route_quotes(quotes: pd.DataFrame, lookups: pd.DataFrame) -> pd.DataFrame:
    """Route the quote as of each lookup's ``ts`` to its ``lane``, and broadcast a few to all lanes.

    The broadcast quotes are an item's first, its latest, and its last in each ``period``. A balance
    in another period or a later batch never needs any others.
    """
    quotes = quotes.sort_values(BY_TIME, ignore_index=True)
    codes, items = pd.factorize(quotes["item"])
    keys = quotes[["period", *BY_TIME]].assign(item=codes, row=quotes.index)
    is_broadcast = ~keys.duplicated("item") | ~keys.duplicated(
        ["item", "period"], keep="last"
    )
    is_broadcast |= keys.row.isin(keys.groupby("item").seq.idxmax())
    lookups = (
        lookups[["ts", "lane"]]
        .assign(item=items.get_indexer(lookups["item"]))
        .sort_values("ts")
    )
    matches = pd.merge_asof(lookups, keys[["item", "ts", "row"]], on="ts", by="item")
    matches = matches[["row", "lane"]].dropna().astype(np.int64).drop_duplicates()
    matches = matches[~is_broadcast.to_numpy()[matches.row]]
    return _concat_frames(
        quotes[is_broadcast],
        quotes.take(matches.row).assign(lane=matches.lane.to_numpy()),
    )


def _price_as_of(balances: pd.DataFrame, quotes: pd.DataFrame) -> pd.DataFrame:
    """Set each balance's ``price`` by as-of join to time-sorted quotes. Cash is priced at 1."""
    balances = balances.drop(columns="price").sort_values("ts")
    priced = pd.merge_asof(
        balances, quotes[["item", "ts", "price"]], on="ts", by="item"
    )
    return priced.assign(price=priced.price.mask(priced["item"] == CASH, 1.0))


def _concat_frames(*frames: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        [frame for frame in frames if len(frame)] or frames[:1], ignore_index=True
    )
