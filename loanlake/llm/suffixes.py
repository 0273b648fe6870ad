"""Minimizer-based suffix sampling and duplicate window detection over sorted suffixes.

Each sliding window is anchored at its minimizer: the short substring with the smallest hash, called
the core. Equal windows select the same offset, and adjacent windows usually share an anchor, so
there is roughly one anchor per half window length. A window is a duplicate if and only if the text
around its anchor matches the text around another anchor far enough in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from loanlake.llm.sorted_runs import common_prefix_length

# A byte range within a document: (document key, start, end).
Span = tuple[bytes, int, int]

_MAX_CORE_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Suffix(NamedTuple):
    """The ``text`` starting at ``position``, with the preceding bytes reversed in ``before``.

    Both are truncated to the extent of the suffix's windows. Negative positions refer to the
    reversed document, where byte ``p`` maps to ``-p - 1``.
    """

    text: bytes
    document: bytes
    position: int
    before: bytes

    def span(self, backward: int, forward: int) -> Span:
        start = self.position - backward
        end = self.position + forward
        return (
            (self.document, start, end) if start >= 0 else (self.document, -end, -start)
        )


def _iter_lcp_intervals(lcp_lengths: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, end)`` for each maximal range of sorted strings sharing a prefix."""
    stack = [(0, 0)]
    for index, length in enumerate([*lcp_lengths[1:], 0], start=1):
        start = index - 1
        while length < stack[-1][0]:
            depth, start = stack.pop()
            yield depth, start, index
        if length > stack[-1][0]:
            stack.append((length, start))


@dataclass(frozen=True)
class Windows:
    """Generates and matches suffixes for sliding windows of ``length`` bytes."""

    length: int

    @property
    def core(self) -> int:
        return min(_MAX_CORE_BYTES, (self.length + 1) // 2)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.length - self.core + 1

    def _anchors(self, text: bytes) -> np.ndarray:
        """Return each window's anchor, computing rolling hashes and minima by width doubling."""
        hashes = np.frombuffer(text, np.uint8) * _HASH_MULTIPLIER
        width = 1
        while step := min(width, self.core - width):
            hashes = ((hashes[:-step] >> 7) + hashes[step:]) * _HASH_MULTIPLIER
            width += step
        packed_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        width = 1
        while step := min(width, self.choices - width):
            packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
            width += step
        return packed_keys & (1 << 31) - 1

    def anchored(self, text: bytes, document: bytes) -> Iterator[Suffix]:
        """Yield the suffix at each anchor in a document."""
        overlap = self.length - 1
        for offset in range(0, len(text) - overlap, _WINDOWS_PER_BATCH):
            chunk = text[offset : offset + _WINDOWS_PER_BATCH + overlap]
            anchors = self._anchors(chunk)
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            ends = [*starts[1:], len(anchors)]
            for start, end, anchor in zip(starts, ends, anchors[starts].tolist()):
                yield Suffix(
                    chunk[anchor : end + overlap],
                    document,
                    offset + anchor,
                    chunk[start:anchor][::-1],
                )

    def mirrored(
        self, text: bytes, document: bytes, position: int, before: bytes
    ) -> Iterator[Suffix]:
        """Yield a reversed suffix covering the same windows, anchored at the end of the core."""
        core_length = self.core
        yield Suffix(
            text[:core_length][::-1] + before,
            document,
            -position - core_length,
            text[core_length:],
        )

    def one_by_one(
        self, text: bytes, document: bytes, position: int, before: bytes
    ) -> Iterator[Suffix]:
        """Expand a suffix into one suffix per window."""
        context = before[::-1] + text
        offset = position - len(before)
        for start in range(len(context) - self.length + 1):
            yield Suffix(
                context[start : start + self.length], document, offset + start, b""
            )

    def repeats(
        self, group: Sequence[Suffix], lcp_lengths: Sequence[int]
    ) -> Iterator[Span]:
        """Find duplicate windows among sorted suffixes, returning one span per matching suffix.

        Within an LCP interval, a suffix's longest backward match is always with an adjacent suffix
        when sorted by ``before``.
        """
        extents: dict[Suffix, tuple[int, int]] = {}
        for forward, start, end in _iter_lcp_intervals(lcp_lengths):
            min_backward = self.length - forward
            candidates = (
                suffix
                for suffix in group[start:end]
                if len(suffix.before) >= min_backward
            )
            for pair in pairwise(sorted(candidates, key=attrgetter("before"))):
                backward = common_prefix_length(pair[0].before, pair[1].before)
                for suffix in pair if backward >= min_backward else ():
                    best_backward, best_forward = extents.get(suffix, (0, 0))
                    extents[suffix] = max(backward, best_backward), max(
                        forward, best_forward
                    )
        return (suffix.span(*extent) for suffix, extent in extents.items())
