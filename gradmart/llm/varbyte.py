"""Stream VByte encoding of 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Its length is stored separately, as two bits of a control byte
that describes four values, the first in the lowest bits. Decoding therefore never inspects the data: a lookup table
maps each control byte to the output positions of its data bytes.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# For each control byte, a mask of which of the sixteen bytes in its four values are stored.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes, zero-padding to a multiple of four values."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, groups.view(np.uint8).ravel()[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values."""
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[_stored_byte_indices(control)] = data
    return decoded_bytes.view("<u4")[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
