"""Column-wise construction of the Burrows-Wheeler transform and LCP array of string collections.

See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012). Round ``j`` inserts the suffix of length ``j`` of every string. Its rank and its
longest common prefix (LCP) with each neighbour are derived from the partial BWT, so suffixes are
never compared or stored. Between passes the arrays are spilled to a file that is read and written
sequentially, and only one collection's arrays are in memory at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

from tallyhouse.llm.arrays import owners, concat_ranges

COLUMNS_PER_PASS = 64
# Sentinel that precedes a full string in the BWT. String bytes are shifted up by one to reserve it.
_END_MARKER = 0


class StringCollection:
    """A collection of strings that tracks the BWT row of each string's last inserted suffix.

    The arrays themselves are passed in and returned: ``bwt[r]`` is the symbol preceding the suffix
    of rank ``r``, and ``lcp[r]`` is that suffix's LCP length with the previous suffix, capped at
    ``depth``. The LCP array ends with a 0 sentinel.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, depth: int):
        self.depth = depth
        self.lengths = np.diff(offsets)
        self.rounds = 0
        self.symbol_type = np.min_scalar_type(int(data.max(initial=0)) + 1)
        self.count_type = np.min_scalar_type(depth + 1)
        self._columns = np.full(
            (self.lengths.max() + 1, len(self.lengths)), _END_MARKER, self.symbol_type
        )
        string_ids = owners(offsets)
        positions_from_end = (
            self.lengths[string_ids] - 1 - concat_ranges(0, self.lengths)
        )
        self._columns[positions_from_end, string_ids] = (
            data.astype(self.symbol_type) + 1
        )
        self._strings = self._rows = np.arange(len(self.lengths))

    @property
    def n_suffixes(self) -> int:
        """The number of suffixes inserted so far, including empty suffixes."""
        return int((np.minimum(self.lengths, self.rounds) + 1).sum())

    @property
    def rounds_left(self) -> int:
        return len(self._columns) - 1 - self.rounds

    def begin(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BWT and LCP arrays for the empty suffixes, ranked by string index."""
        return self._columns[0], np.zeros(len(self.lengths) + 1, self.count_type)

    def insert_column(
        self, bwt: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert the next suffix of every unfinished string and return the updated arrays."""
        is_active = self.lengths[self._strings] > self.rounds
        string_ids = self._strings[is_active]
        rows = self._rows[is_active]
        symbols = bwt[rows]
        self.rounds += 1

        # LF mapping: suffixes with the same first symbol are ordered by its occurrences in the BWT.
        occurrences = np.argsort(bwt, kind="stable")
        is_latest = np.zeros(len(bwt), bool)
        is_latest[rows] = True
        sorted_ranks = np.flatnonzero(is_latest.take(occurrences, mode="wrap"))
        order = np.argsort(symbols, kind="stable")
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks

        # A new suffix's neighbours therefore extend the rows of the nearest occurrences on either
        # side. Its LCP with each is one more than the minimum LCP over the rows in between.
        prev_rows = occurrences.take(ranks - 1, mode="clip")
        next_rows = occurrences.take(ranks + 1, mode="clip")
        prev_rows = np.where(bwt[prev_rows] == symbols, prev_rows, rows)
        next_rows = np.where(bwt[next_rows] == symbols, next_rows, rows)
        min_lcp = np.minimum.reduceat(
            lcp, np.column_stack([prev_rows, rows, next_rows]).ravel() + 1
        )
        extended_lcp = np.minimum(min_lcp + 1, self.depth)

        self._strings, self._rows = string_ids[order], sorted_ranks + len(string_ids)
        is_old = np.ones(len(lcp) + len(string_ids), bool)
        is_old[self._rows] = False
        new_bwt = np.empty(len(is_old) - 1, bwt.dtype)
        new_lcp = np.empty(len(is_old), lcp.dtype)
        new_bwt[is_old[:-1]], new_lcp[is_old] = bwt, lcp
        new_bwt[self._rows] = self._columns[self.rounds][self._strings]
        new_lcp[self._rows] = (extended_lcp[0::3] * (prev_rows < rows))[order]
        new_lcp[self._rows + 1] = (extended_lcp[1::3] * (next_rows > rows))[order]
        return new_bwt, new_lcp

    def suffix_ranks(
        self, bwt: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the suffix array as ``(length, string_ids, ranks)`` for each suffix length."""
        lf_mapping = np.empty(len(bwt), np.int64)
        lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
        string_ids = ranks = np.arange(len(self.lengths))
        for length in range(1, len(self._columns)):
            has_suffix = self.lengths[string_ids] >= length
            string_ids = string_ids[has_suffix]
            ranks = lf_mapping[ranks[has_suffix]]
            yield length, string_ids, ranks


def build_transforms(
    collections: Sequence[StringCollection],
    work_dir: str,
    columns_per_pass: int = COLUMNS_PER_PASS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build and yield the ``bwt, lcp`` arrays of each collection, in input order.

    :param work_dir: directory for spill files, on a file system that Arrow supports.
    :param columns_per_pass: number of rounds to run each time a collection is loaded.
    """
    with _temp_directory(work_dir) as (fs, temp_dir):
        current_path = f"{temp_dir}/0"
        with fs.open_output_stream(current_path) as sink:
            for collection in collections:
                _write(sink, *collection.begin())
        for start_round in range(
            0, max(c.rounds_left for c in collections), columns_per_pass
        ):
            previous_path, current_path = (
                current_path,
                f"{temp_dir}/{start_round + columns_per_pass}",
            )
            with (
                fs.open_input_stream(previous_path) as source,
                fs.open_output_stream(current_path) as sink,
            ):
                for collection in collections:
                    arrays = _read(source, collection)
                    for _ in range(min(columns_per_pass, collection.rounds_left)):
                        arrays = collection.insert_column(*arrays)
                    _write(sink, *arrays)
            fs.delete_file(previous_path)
        with fs.open_input_stream(current_path) as source:
            for collection in collections:
                yield _read(source, collection)


def _write(sink: NativeFile, bwt: np.ndarray, lcp: np.ndarray) -> None:
    sink.write(bwt.tobytes() + lcp.tobytes())


def _read(
    source: NativeFile, collection: StringCollection
) -> tuple[np.ndarray, np.ndarray]:
    def read_array(count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(source.read(count * dtype.itemsize), dtype)

    size = collection.n_suffixes
    return read_array(size, collection.symbol_type), read_array(
        size + 1, collection.count_type
    )


@contextmanager
def _temp_directory(work_dir: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory unique to this task attempt and delete it on exit."""
    fs, parent_dir = FileSystem.from_uri(work_dir.replace("s3a://", "s3://", 1))
    temp_dir = f"{parent_dir}/{uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield fs, temp_dir
    finally:
        fs.delete_dir(temp_dir)
