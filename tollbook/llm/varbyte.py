"""Byte-aligned variable-length integers with separate control bytes (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian data bytes. One control byte holds the widths of four
integers, two bits each starting at the least significant bit, so decoding is a branchless table lookup.
"""

import numpy as np

from tollbook.llm.arrays import lengths_to_offsets, unaligned_view

GROUP_SIZE = 4

_WIDTHS = (((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1).astype(np.uint8)
_STARTS = np.cumsum(_WIDTHS, axis=1, dtype=np.uint8) - _WIDTHS
_GROUP_BYTES = _WIDTHS.sum(axis=1, dtype=np.uint8)
_MASKS = ((1 << 8 * _WIDTHS.astype(np.int64)) - 1).astype(np.uint32)
_USED_BYTES = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, -1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes. The input length must be a multiple of four."""
    values = np.ascontiguousarray(values, dtype="<u4")
    width_codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        width_codes[0::4]
        | width_codes[1::4] << 2
        | width_codes[2::4] << 4
        | width_codes[3::4] << 6
    )
    return control, values.view(np.uint8).compress(
        _USED_BYTES.take(control, axis=0).ravel()
    )


def data_offsets(control: np.ndarray) -> np.ndarray:
    """Return the data offset for each control byte, followed by the total data length."""
    return lengths_to_offsets(_GROUP_BYTES[control])


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of :func:`encode` into the original values."""
    value_offsets = data_offsets(control)[:-1, None] + _STARTS.take(control, axis=0)
    return (
        unaligned_view(data, "<u4").take(value_offsets) & _MASKS.take(control, axis=0)
    ).ravel()
