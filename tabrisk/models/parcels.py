"""Compact serialisation of NumPy arrays, for stages that shuffle many rows between tasks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialise and compress arrays losslessly. ``uint8`` arrays containing only 0 and 1 are bit-packed first."""
    entries = [
        (
            (np.packbits(array), array.shape)
            if array.dtype == np.uint8 and array.max(initial=0) < 2
            else (array, None)
        )
        for array in arrays
    ]
    pickled = pickle.dumps(entries)
    return len(pickled).to_bytes(8) + pa.compress(pickled, "zstd", asbytes=True)


def unpack(payload: bytes) -> list[np.ndarray]:
    entries = pickle.loads(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd")
    )
    return [
        np.unpackbits(array, count=math.prod(shape)).reshape(shape) if shape else array
        for array, shape in entries
    ]
