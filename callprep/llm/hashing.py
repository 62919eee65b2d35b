"""64-bit names for pieces of text, computed for whole arrays at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BYTE_NAMES = np.random.default_rng(2025).integers(0, 1 << 63, 256, dtype=np.uint64)
LEFT, RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    x = a * LEFT
    x ^= x >> np.uint64(29)
    x += b * RIGHT
    return x


def mixed(a: np.ndarray) -> np.ndarray:
    """Names whose every bit depends on every bit of ``a``."""
    x = (a ^ a >> np.uint64(31)) * RIGHT
    x = (x ^ x >> np.uint64(29)) * LEFT
    return x ^ x >> np.uint64(32)


def text_bytes(text: pa.Scalar) -> np.ndarray:
    """The UTF-8 bytes of a text; none for null."""
    return np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.empty(0, np.uint8)
