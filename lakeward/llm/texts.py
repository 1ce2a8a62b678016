"""Batches of texts and their tokens, stored as flat arrays for vectorized processing in a task."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from lakeward.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges

_SPACE = ord(" ")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256))).lower()


ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
"""Tokenizes text into runs of ASCII letters, digits and non-ASCII characters."""

NON_WHITESPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
"""Tokenizes text on ASCII whitespace."""


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Read the UTF-8 bytes of a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given byte positions in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the given byte ranges of ``data`` as a new `Texts`."""
        return Texts(
            self.data[ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
        )

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the given byte ranges of ``data`` as Python ``bytes`` objects."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``.

    Each word in ``spelled`` has one trailing space, so phrases can be sliced out without joining.
    """

    spelled: Texts
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize a text column using `ALPHANUMERIC` or `NON_WHITESPACE`."""
        texts = Texts.of(column)
        delimited = np.insert(texts.data, texts.offsets[1:], _SPACE)
        normalized = np.frombuffer(
            delimited.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = normalized != _SPACE
        follows_word_byte = np.roll(is_word_byte, 1)
        word_ends = np.flatnonzero(follows_word_byte & ~is_word_byte)
        offsets = np.searchsorted(word_ends, texts.offsets + np.arange(len(texts) + 1))
        data = normalized[is_word_byte | follows_word_byte]
        return cls(
            Texts(data, np.append(0, np.flatnonzero(data == _SPACE) + 1)), offsets
        )

    def __len__(self) -> int:
        return len(self.spelled)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the vocabulary."""
        encoded = self.spelled.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
