"""Building blocks for finding long repeated byte strings: anchors and sorted suffixes.

Every string of ``MATCH_BYTES`` bytes contains ``SPAN`` shorter grams.  The
gram with the smallest hash, the leftmost of equals, is the string's anchor.
Equal strings have equal anchors at equal places, so only the suffixes that
start at anchors, about one in thirteen, have to be sorted to meet every match.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from writerscope.functions.shipping import ship_with_tasks

MATCH_BYTES = 50
GRAM_BYTES = 24
SPAN = MATCH_BYTES - GRAM_BYTES + 1


class Anchors(NamedTuple):
    """Per anchor: its place, the first and last string start that it stands for, its hash and its text."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def _words(joined: bytes) -> np.ndarray:
    """The eight bytes at every place, as one number each."""
    data = np.frombuffer(joined, np.uint8)
    return np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))


def _gram_hashes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    h = words[at] * np.uint64(0x9E3779B97F4A7C15)
    for skip, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        h = ((h ^ (h >> np.uint64(32))) + words[at + skip]) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def find_anchors(texts: list[bytes]) -> tuple[bytes, np.ndarray, Anchors]:
    """The joined texts, where each one starts (and the end), and the anchors of all strings inside them."""
    joined = b"".join(texts)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    none = np.empty(0, np.int64)
    if len(joined) < MATCH_BYTES:
        return joined, starts, Anchors(none, none, none, np.empty(0, np.uint64), none)
    words = _words(joined)
    # Grams are ranked by a hash of their first eight bytes.
    rank = (words[:len(joined) - GRAM_BYTES + 1] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    least, width = rank, 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step

    windows = np.lib.stride_tricks.sliding_window_view(rank, SPAN)
    # Strings in a row with the same smallest rank share an anchor; no run crosses the end of a text.
    ends = np.maximum(starts[1:] - MATCH_BYTES + 1, starts[:-1])
    first = np.sort(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, starts[:-1], ends]), kind="stable")
    first = first[np.diff(first, prepend=-1) > 0]
    text = np.searchsorted(starts, first, side="right") - 1
    stop = np.append(first[1:], len(joined))
    inside = first < np.append(ends, 0)[text]
    first, stop, text = first[inside], stop[inside], text[inside]
    at = first + (windows[first] == least[first, None]).argmax(axis=1)
    found = []
    while len(first):
        found.append((at, first, np.minimum(stop - 1, at), text))
        # A run that outlasts its anchor goes on with the next gram of equal rank.
        more = at < stop - 1
        first, stop, text = at[more] + 1, stop[more], text[more]
        at = first + (windows[first] == least[first, None]).argmax(axis=1)
    at, first, last, text = (np.concatenate(c) if found else none for c in (zip(*found) if found else [none] * 4))
    order = np.argsort(first, kind="stable")
    at = at[order]
    return joined, starts, Anchors(at, first[order], last[order], _gram_hashes(words, at), text[order])


def sort_strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix by multikey quicksort on eight bytes at a time.

    Only rows that tie so far are compared on their next eight bytes.
    Returns the order and, for each sorted row, the length of the prefix it
    shares with the row before (-1 for the first).
    """
    words = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable") if len(rows) else np.empty(0, np.int64)
    tie = np.zeros(len(rows), np.int64)
    key = words[order, 0]
    for column in range(1, words.shape[1]):
        fresh = np.diff(key, prepend=key[:1]) != 0
        tie[1:] = np.cumsum(fresh[1:] | (np.diff(tie) != 0))
        open_ = np.zeros(len(rows), bool)
        same = tie[1:] == tie[:-1]
        open_[1:] |= same
        open_[:-1] |= same
        places = np.flatnonzero(open_)
        if not len(places):
            break
        key = np.zeros(len(rows), np.uint64)
        again = np.lexsort((words[order[places], column], tie[places]))
        order[places] = order[places][again]
        key[places] = words[order[places], column]
    shared = np.full(len(rows), -1)
    differ = rows[order[1:]] != rows[order[:-1]]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, shared


class PrefixGroups:
    """Numbers the groups of rows that share a prefix of any given length."""

    def __init__(self, rows: np.ndarray):
        self.order, self.shared = sort_strings(rows)

    def of(self, length: int) -> np.ndarray:
        groups = np.empty(len(self.order), np.int64)
        groups[self.order] = np.cumsum(self.shared < length)
        return groups


ship_with_tasks(__name__)
