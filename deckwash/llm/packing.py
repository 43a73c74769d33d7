"""Serialise NumPy arrays into a single compressed value for a Spark binary column."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

# A packed array starts with its NumPy type code and its length.
ARRAY_HEADER = "<cQ"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialise arrays to compressed bytes.

    Each byte plane is compressed separately, which works well for small integers.
    """
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(struct.calcsize(ARRAY_HEADER) + array.nbytes for array in arrays)
    )
    chunks = []
    for array in arrays:
        header = struct.pack(ARRAY_HEADER, array.dtype.char.encode(), len(array))
        chunks.append(stream.compress(header))
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            chunks.append(stream.compress(plane.tobytes()))
            chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, stream.flush()])


def unpack(data: bytes) -> list[np.ndarray]:
    """Deserialise the arrays from bytes produced by `pack`."""
    buffer = zstandard.decompress(data)
    offset = 0
    arrays = []
    while offset < len(buffer):
        type_code, length = struct.unpack_from(ARRAY_HEADER, buffer, offset)
        dtype = np.dtype(type_code.decode())
        offset = offset + struct.calcsize(ARRAY_HEADER)
        planes = np.frombuffer(buffer, np.uint8, length * dtype.itemsize, offset)
        arrays.append(planes.reshape(dtype.itemsize, length).T.flatten().view(dtype))
        offset += len(planes)
    return arrays


def narrow(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits, which speeds up packing and sorting."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
