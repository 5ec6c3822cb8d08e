"""Store and tokenize a block of texts in one contiguous UTF-8 buffer, avoiding a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


# Byte classes for tokenization: NOT_SPACE matches anything but ASCII whitespace, and
# ALPHANUMERIC matches ASCII letters, ASCII digits and all non-ASCII characters.
NOT_SPACE = byte_class(byte for byte in range(256) if not bytes([byte]).isspace())
ALPHANUMERIC = byte_class(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()
)

_SPACE = pa.scalar(b" ", pa.large_binary())
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def decode_utf8(texts: pa.Array) -> list[str | None]:
    """Decode to Python strings. Spark does not validate its strings, so invalid UTF-8 is replaced with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [None if text is None else text.decode(errors="replace") for text in encoded]


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Self:
        """Build from an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def byte_values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Lowercase A-Z only, which preserves byte offsets."""
        return Texts(self.data.lower(), self.offsets)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy with spans of ``data`` removed. Spans must be ascending, disjoint and each within one text."""
        retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            b"".join(self.data[start:end] for start, end in retained_spans),
            self.offsets - removed_before,
        )

    def words(self, word_class: bytes) -> "Words":
        """Tokenize each text into maximal runs of bytes in ``word_class``, a ``byte_class`` table."""
        in_word = np.frombuffer(self.data.translate(word_class), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        bounds = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        words_and_gaps = Texts(self.data, bounds).to_arrow()
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning word IDs and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Words":
        """Return a copy with the given word ranges removed."""
        retained = np.delete(
            np.arange(len(self.starts)), concat_ranges(starts, ends - starts)
        )
        return Words(
            self.data,
            self.starts[retained],
            self.ends[retained],
            np.searchsorted(retained, self.offsets),
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.offsets, self.to_arrow()), _SPACE
        )

    def hashes(self) -> np.ndarray:
        return slice_hashes(self.data, self.starts, self.ends - self.starts)


def slice_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each slice, in eight-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunks[positions] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, sizes)
    long_slices = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_slices] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    slice_ids = np.repeat(long_slices, extra_chunk_counts)
    hashes[long_slices] += np.add.reduceat(
        hash_chunks(
            starts[slice_ids] + chunk_offsets, sizes[slice_ids] - chunk_offsets
        ),
        sizes_to_offsets(extra_chunk_counts)[:-1],
    )
    return hashes
