"""Serialize arrays to compressed bytes so they can be shuffled as a single value."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of mantissa bits in a float64.
MANTISSA_BITS = 52


def pack(*arrays: np.ndarray) -> bytes:
    """Flatten and compress each array separately, and prepend a header with their dtypes and sizes."""
    chunks = [
        pa.compress(np.ascontiguousarray(array).reshape(-1).data, "zstd", asbytes=True)
        for array in arrays
    ]
    header = [
        (ord(array.dtype.char), array.nbytes, len(chunk))
        for array, chunk in zip(arrays, chunks)
    ]
    return b"".join(
        [bytes([len(arrays)]), np.array(header, np.uint32).tobytes(), *chunks]
    )


def unpack(data: bytes) -> list[np.ndarray]:
    header = np.frombuffer(data, np.uint32, 3 * data[0], offset=1)
    arrays = []
    remaining = memoryview(data)[1 + header.nbytes :]
    for dtype_code, raw_size, compressed_size in header.reshape(-1, 3).tolist():
        arrays.append(
            np.frombuffer(
                pa.decompress(remaining[:compressed_size], raw_size, "zstd"),
                chr(dtype_code),
            )
        )
        remaining = remaining[compressed_size:]
    return arrays


def pack_floats(values: np.ndarray, precision: int = MANTISSA_BITS) -> bytes:
    """Serialize floats, rounded to `precision` mantissa bits.

    The most frequent values are dictionary-encoded as one byte each. The rest use byte stream splitting, since
    only the high bytes compress.
    """
    rounding_unit = 1 << (MANTISSA_BITS - precision)
    bits = (values.view(np.int64) + rounding_unit // 2) & -rounding_unit
    distinct, counts = np.unique(bits, return_counts=True)
    repeated_indices = np.flatnonzero(counts > 1)
    dictionary = distinct[
        repeated_indices[np.argsort(-counts[repeated_indices], kind="stable")[:255]]
    ]
    codes = (
        pc.index_in(bits, pa.array(dictionary))
        .fill_null(len(dictionary))
        .to_numpy()
        .astype(np.uint8)
    )
    return pack(
        dictionary,
        codes,
        *bits[codes == len(dictionary)].view(np.uint8).reshape(-1, 8).T
    )


def unpack_floats(data: bytes) -> np.ndarray:
    dictionary, codes, *byte_streams = unpack(data)
    bits = np.append(dictionary, 0)[codes]
    bits[codes == len(dictionary)] = (
        np.stack(byte_streams, axis=1).reshape(-1).view(np.int64)
    )
    return bits.view(float)


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integer values to the smallest unsigned dtype that holds them, if they fit in 32 bits."""
    max_count = counts.max(initial=0)
    return (
        counts.astype(np.min_scalar_type(int(max_count)))
        if max_count < 2**32
        else counts
    )
