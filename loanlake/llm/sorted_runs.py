"""Front coding and k-way merging of sorted byte strings using longest common prefixes (LCPs).

See Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes" (2008), and Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, Any]

_EXHAUSTED = (-1, b"", None)
_INITIAL_PROBE_BYTES = 12


def common_prefix_length(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the LCP length, skipping the first ``start`` bytes, which are assumed equal."""
    end = min(len(left), len(right))
    probe_end = start + _INITIAL_PROBE_BYTES
    if probe_end < end and left[start:probe_end] != right[start:probe_end]:
        end = probe_end
    diff_bits = int.from_bytes(left[start:end], "big") ^ int.from_bytes(
        right[start:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode sorted strings as LCP lengths with the previous string and the remaining suffixes."""
    lcps = [
        common_prefix_length(left, right) for left, right in pairwise([b"", *strings])
    ]
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def decode(
    lcps: Iterable[int], suffixes: Iterable[bytes], payloads: Iterable
) -> Iterator[Entry]:
    """Yield the decoded entries of a front-coded run."""
    string = b""
    for lcp, suffix, payload in zip(lcps, suffixes, payloads):
        string = string[:lcp] + suffix
        yield lcp, string, payload


def merge(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs with an LCP-aware loser tree, skipping prefixes known to be equal.

    Each node stores the loser of its comparison and that loser's LCP with the winner. The last
    output precedes both the next entry in its run and every loser on its path to the root. Of any
    two such entries, the one with the longer LCP with that output therefore sorts first. Bytes are
    compared only when the LCPs tie, starting after the common prefix.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    lcps, strings, payloads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        """Return the (winner, loser) run indices, updating the loser's LCP if the LCPs tie."""
        if lcps[left] != lcps[right] or lcps[left] < 0:
            return (left, right) if lcps[left] > lcps[right] else (right, left)
        lcp = common_prefix_length(strings[left], strings[right], lcps[left])
        if strings[left][lcp : lcp + 1] > strings[right][lcp : lcp + 1]:
            left, right = right, left
        lcps[right] = lcp
        return left, right

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        lcps[winner], strings[winner], payloads[winner] = next(runs[winner], _EXHAUSTED)
        node = (winner + n_runs) >> 1
        while node:
            stored_loser = losers[node]
            if lcps[stored_loser] > lcps[winner]:
                winner, losers[node] = stored_loser, winner
            elif lcps[stored_loser] == lcps[winner]:
                winner, losers[node] = compare_runs(winner, stored_loser)
            node >>= 1
