"""Numeric kernels with no built-in Spark equivalent, applied to bounded batches or tiles.

The module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compose_earlier_steps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run an exclusive prefix scan of the affine transforms ``x -> _factor * x + _term``.

    Appends ``_scale`` and ``_offset``, the composition of all preceding transforms in the group.
    Rows must be sorted, with ``_opens`` set on the first row of each group.
    """
    carry_scale, carry_offset = 1.0, 0.0
    for batch in batches:
        factor, term, is_group_start = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("_factor", "_term", "_opens")
        )
        scale = np.where(is_group_start, 1.0, np.r_[carry_scale, factor[:-1]])
        offset = np.where(is_group_start, 0.0, np.r_[carry_offset, term[:-1]])
        row_idx = np.arange(len(batch))
        pos_in_group = row_idx - np.maximum.accumulate(row_idx * is_group_start)
        for level in range(int(pos_in_group.max()).bit_length()):
            current_idx = np.flatnonzero(pos_in_group >> level)
            prev_idx = current_idx - (1 << level)
            offset[current_idx] += scale[current_idx] * offset[prev_idx]
            scale[current_idx] *= scale[prev_idx]
        carry_scale = factor[-1] * scale[-1]
        carry_offset = factor[-1] * offset[-1] + term[-1]
        batch = batch.append_column("_scale", pa.array(scale))
        yield batch.append_column("_offset", pa.array(offset))


def top_correlated_peers_in_tile(
    tile: pd.DataFrame, top_k: int, min_overlap: int
) -> pd.DataFrame:
    """Return the ``top_k`` most correlated ``is_peer`` series for each ``is_subject`` series.

    Masked matrix products restrict each pair to the windows present in both series.
    """
    tile = tile.sort_values("stock_id")
    row_idx = np.repeat(np.arange(len(tile)), tile["windows"].map(len))
    windows, col_idx = np.unique(
        np.concatenate(tile["windows"].tolist()), return_inverse=True
    )

    def to_dense(series: list[np.ndarray]) -> np.ndarray:
        dense = np.zeros((len(tile), len(windows)))
        dense[row_idx, col_idx] = np.concatenate(series)
        return dense

    present = to_dense([np.ones(len(values)) for values in tile["values"]])
    centred = to_dense([values - np.median(values) for values in tile["values"]])
    ranks = to_dense(
        [np.unique(values, return_inverse=True)[1] for values in tile["values"]]
    )
    is_subject = tile["is_subject"].to_numpy()
    is_peer = tile["is_peer"].to_numpy()
    overlap = present[is_subject] @ present[is_peer].T

    def compute_moments(
        left_mask: np.ndarray, right_mask: np.ndarray, count: np.ndarray
    ) -> tuple:
        total, sum_sq, rank_total, rank_sum_sq = (
            m[left_mask] @ present[right_mask].T
            for m in (centred, centred**2, ranks, ranks**2)
        )
        # Integer ranks detect constant series exactly, unlike a floating-point variance.
        varies = (rank_total % count != 0) | (
            rank_sum_sq != rank_total * (rank_total // count)
        )
        return total, sum_sq - total**2 / count, varies

    stock_ids = tile["stock_id"].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, ss_x, x_varies = compute_moments(is_subject, is_peer, overlap)
        sum_y, ss_y, y_varies = (
            m.T for m in compute_moments(is_peer, is_subject, overlap.T)
        )
        ss_xy = centred[is_subject] @ centred[is_peer].T - sum_x * sum_y / overlap
        correlation = np.clip(ss_xy / np.sqrt(ss_x * ss_y), -1, 1)
    not_self = np.flatnonzero(is_subject)[:, None] != np.flatnonzero(is_peer)
    is_valid = (
        (overlap >= min_overlap)
        & x_varies
        & y_varies
        & not_self
        & ~np.isnan(correlation)
    )
    score = np.where(is_valid, correlation.round(9), -np.inf)

    is_top_k = np.zeros_like(is_valid)
    np.put_along_axis(
        is_top_k, np.argsort(-score, axis=1, kind="stable")[:, :top_k], True, axis=1
    )
    selected = np.nonzero(is_top_k & is_valid)
    return pd.DataFrame(
        {
            "stock_id": stock_ids[is_subject][selected[0]],
            "peer_id": stock_ids[is_peer][selected[1]],
            "correlation": correlation[selected],
            "score": score[selected],
            "common_windows": overlap[selected].astype("int64"),
        }
    )
