"""Number arrays as compact binary values, for rows that carry many numbers."""

from __future__ import annotations

import numpy as np
import zstandard


def squeeze(values: np.ndarray) -> bytes:
    """Non-negative whole numbers in the narrowest width that holds them, byte
    plane by byte plane, compressed."""
    top = int(values.max()) if len(values) else 0
    width = next(w for w in (1, 2, 4, 8) if top < 1 << 8 * w)
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 3)


def expand(raw: bytes) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    planes = np.frombuffer(zstandard.decompress(raw[1:]), np.uint8).reshape(raw[0], -1)
    return np.ascontiguousarray(planes.T).view(f"<u{raw[0]}").ravel().astype(np.int64)


def expand_all(column) -> np.ndarray:
    """The numbers of several such values, one after the other."""
    return np.concatenate([np.zeros(0, np.int64), *map(expand, column)])
