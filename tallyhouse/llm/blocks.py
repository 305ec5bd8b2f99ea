"""Compressed binary blocks of small numbers, used to shuffle and store n-grams."""

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Transpose the rows of a numeric array into byte planes and compress them with Zstandard."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    rows = np.ascontiguousarray(values).ravel().view(np.uint8).reshape(-1, width)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(rows.size)
    # Encode each byte plane separately, since some are high-entropy and others nearly constant.
    planes = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in rows.T
    )
    return b"".join(planes) + compressor.flush() if rows.size else b""


def unpack(packed: pa.Scalar, dtype: type, *row_shape: int) -> np.ndarray:
    """Decode an array encoded by :func:`pack`."""
    data = packed.as_py()
    width = np.dtype(dtype).itemsize * int(np.prod(row_shape))
    planes = np.frombuffer(data and zstandard.decompress(data), np.uint8).reshape(
        width, -1
    )
    return planes.T.ravel().view(dtype).reshape(-1, *row_shape)


def pack_sorted(sorted_values: np.ndarray) -> bytes:
    """Delta-encode and compress sorted unsigned 64-bit integers."""
    return pack(np.diff(sorted_values, prepend=np.uint64(0)))


def unpack_sorted(packed: pa.Scalar) -> np.ndarray:
    """Decode an array encoded by :func:`pack_sorted`."""
    return unpack(packed, np.uint64).cumsum()


def shard_slices(
    sorted_keys: np.ndarray, key_bits: int, shard_bits: int
) -> list[slice]:
    """Return one slice of the sorted keys per shard, partitioned by the top ``shard_bits`` bits."""
    lower_bounds = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(
        key_bits - shard_bits
    )
    starts = np.searchsorted(sorted_keys, lower_bounds).tolist()
    return list(map(slice, starts, [*starts[1:], len(sorted_keys)]))
