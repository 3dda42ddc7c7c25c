"""Golomb-Rice coding (power-of-two divisor) for sorted sets of uniformly distributed integers."""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Delta-encode ascending non-negative integers, writing all remainders in binary, then all quotients in unary."""
    deltas = np.diff(values, prepend=0)
    width = max((int(deltas.sum()) // max(len(deltas), 1)).bit_length() - 1, 0)
    quotients = deltas >> width
    remainders = deltas[:, None] >> np.arange(width) & 1
    bits = np.zeros(remainders.size + quotients.sum() + len(deltas), np.uint8)
    bits[: remainders.size] = remainders.ravel()
    bits[remainders.size + np.cumsum(quotients + 1) - 1] = 1
    return struct.pack(_HEADER_FORMAT, len(deltas), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back to the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
