"""Elias-Fano coding (Vigna, 2013) of n sorted integers below U in about 2 + log2(U / n) bits each."""

from typing import NamedTuple

import numpy as np

# Sampling interval of the select directory, in set bits. The directory adds at most an eighth of a bit per value.
SELECT_STEP = 256


class EliasFano(NamedTuple):
    """An encoded non-decreasing sequence. All fields are arrays, so they can be stored directly.

    `shape` holds the number of values and the bit width of their low parts, which are bit-packed in `lows`. In `highs`,
    value i sets the bit at its high part plus i. `directory` holds the position of every `SELECT_STEP`th set bit.
    """

    shape: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    directory: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = values.astype("<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values must not fall")
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :width]
        positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high_bits = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        high_bits[positions] = 1
        return cls(
            np.array([count, width], "<u8"),
            np.packbits(low_bits, bitorder="little"),
            np.packbits(high_bits, bitorder="little"),
            positions[::SELECT_STEP].astype(np.min_scalar_type(len(high_bits))),
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range [`start`, `stop`), reading only the nearby bits."""
        count, width = self.shape.tolist()
        if not 0 <= start <= stop <= count:
            raise IndexError(
                f"There are {count} values, so none from {start} to {stop}"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        entry, offset = divmod(start, SELECT_STEP)
        next_entry = -(-stop // SELECT_STEP)
        start_bit = int(self.directory[entry])
        end_bit = (
            int(self.directory[next_entry])
            if next_entry < len(self.directory)
            else 8 * len(self.highs)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, end_bit))[
                offset : offset + stop - start
            ]
        )
        highs = (positions - np.arange(start, stop)).astype(np.uint64)

        low_bits = _unpack_bits(self.lows, start * width, stop * width).reshape(
            stop - start, width
        )
        return highs << np.uint64(width) | low_bits @ (
            np.uint64(1) << np.arange(width, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, start_bit: int, end_bit: int) -> np.ndarray:
    byte_aligned_bits = np.unpackbits(
        packed[start_bit // 8 : (end_bit + 7) // 8], bitorder="little"
    )
    return byte_aligned_bits[start_bit % 8 :][: end_bit - start_bit]
