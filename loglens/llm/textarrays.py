"""Words, lines and rolling hashes of many texts at once, on numpy arrays.

Arrow hands a task its texts as one run of UTF-8 bytes.  The functions here keep that form:
a ``Texts`` block covers a bounded number of bytes (a single longer text forms a block of its
own), so memory stays level whatever the batch size, and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
#: Longest run of bytes hashed by running sums alone.
PIECE = 448

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.Generator(np.random.PCG64(20240117)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of two hashes."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + mix(b + np.uint64(0x632BE59BD9B4E019)))


class _Powers:
    """``base**i`` modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 2**64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base of running hashes."""
    return _POWERS.upto(n)


def inverse_powers(n: int) -> np.ndarray:
    return _INVERSES.upto(n)


def window_hash(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive unit hashes, by doubling.

    Runs may straddle two texts; callers keep those whose first and last unit share a text.
    """
    if len(units) < length:
        return np.zeros(0, np.uint64)
    out, done, power, size = None, 0, units, 1
    while True:
        if length & size:
            out = power if out is None else pair_hash(out[: len(power) - done], power[done:])
            done += size
        if done == length:
            return out[: len(units) - length + 1]
        power = pair_hash(power[: len(power) - size], power[size:])
        size *= 2


class Texts:
    """A block of consecutive texts of one Arrow batch."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray) -> None:
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def space(self) -> np.ndarray:
        return _SPACE[self.data]

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        word = ~self.space
        start, end = word.copy(), word.copy()
        start[1:] &= self.space[:-1]
        end[:-1] &= self.space[1:]
        cut = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        start[cut] |= word[cut]
        end[cut - 1] |= word[cut - 1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of every word (``[^\\x20\\x09-\\x0D]+``) of the block."""
        return self._edges[0]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Words before each text: text ``i`` has words ``word_offsets[i]:word_offsets[i + 1]``."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    @cached_property
    def prefix(self) -> np.ndarray:
        """Running sums behind ``span_hash``."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _POWERS.upto(len(self.data)), out=out[1:])
        return out

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span, equal for equal bytes anywhere.

        The running sums alone give some long spans one hash, such as certain patterns of two letters
        and their mirror image.  So longer spans are hashed in pieces, and these chained.
        """
        out = self._piece_hash(starts, np.minimum(ends, starts + PIECE))
        at, left = PIECE, np.flatnonzero(ends - starts > PIECE)
        while len(left):
            first = starts[left] + at
            out[left] = pair_hash(out[left], self._piece_hash(first, np.minimum(ends[left], first + PIECE)))
            at, left = at + PIECE, left[ends[left] > first + PIECE]
        return out

    def _piece_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.prefix[ends] - self.prefix[starts]) * _INVERSES.upto(len(self.data) + 1)[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, text) of every line, cut at LF; a text without bytes has one empty line."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], feeds + 1])
        ends = np.concatenate([feeds, self.offsets[1:]])
        text = np.arange(len(self))
        owner = np.searchsorted(self.offsets, feeds, "right") - 1
        order = np.argsort(np.concatenate([text, owner]) * (len(self.data) + 1) + starts, kind="stable")
        close = np.argsort(np.concatenate([owner, text]) * (len(self.data) + 1) + ends, kind="stable")
        return starts[order], ends[close], np.concatenate([text, owner])[order]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES, lower: bool = False) -> Iterator[Texts]:
    """Cut a string column into blocks of at most ``limit`` bytes; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        end = min(end, n)
        part = data[offsets[at]: offsets[end]]
        yield Texts(at, lower_ascii(part) if lower else part, offsets[at: end + 1] - offsets[at])
        at = end


def first_in_group(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the index of the first row with equal keys, and the size of its group."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    group = np.cumsum(new) - 1
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(order)))
    first, size = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    first[order], size[order] = order[heads][group], sizes[group]
    return first, size


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Mask of ``n`` units covered by runs of ``length`` units (one for all, or one each) from each start."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, n), -1)
    return np.cumsum(steps[:-1]) > 0
