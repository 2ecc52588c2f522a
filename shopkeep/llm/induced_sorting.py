"""Suffixes in order, with their common prefixes, by external induced sorting.

A suffix that is larger than its successor takes its place from that
successor, and so does one that is smaller: once the few suffixes between a
falling and a rising stretch are in order, two sweeps over the text put all
others behind and before them.  Those few are ordered by naming the stretches
between them and sorting the much shorter text of names in the same way.

The sweeps take suffixes from a priority queue: the first symbol is the
priority, and within it the order of arrival is the right one.  An entry is a
suffix's place and the length of the prefix it shares with the entry before
it.  What exceeds the memory given is kept in a file.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import numpy as np

BLOCK = 1 << 15
#: Queue entries held in memory, in bytes, before they go to a file.
QUEUE_BYTES = 64 << 20
#: A text of names up to this length is sorted in memory.
NAMES_IN_MEMORY = 1 << 22
#: Larger names are written as two digits, to keep the queue's priorities few.
MOST_SYMBOLS = 1 << 12

Entries = tuple[np.ndarray, np.ndarray]


class DiskQueue:
    """A first-in, first-out queue of places and common prefixes for each symbol."""

    def __init__(self, memory: int):
        self.entries: dict[int, deque] = defaultdict(deque)
        self.memory, self.held, self.file = memory, 0, None

    def push(self, symbols: np.ndarray, places: np.ndarray, common: np.ndarray) -> None:
        """Add entries that are grouped by symbol."""
        cuts = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(symbols)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                self.entries[int(symbols[start])].append((places[start:end], common[start:end]))
        self.held += places.nbytes + common.nbytes
        if self.held > self.memory:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for waiting in self.entries.values():
            for i, entry in enumerate(waiting):
                if isinstance(entry[0], np.ndarray):
                    waiting[i] = (self.file.tell(), len(entry[0]))
                    self.file.write(entry[0].astype(np.int64).tobytes() + entry[1].tobytes())
        self.held = 0

    def _load(self, entry: tuple) -> Entries:
        if isinstance(entry[0], np.ndarray):
            self.held -= entry[0].nbytes + entry[1].nbytes
            return entry
        self.file.seek(entry[0])
        return np.frombuffer(self.file.read(8 * entry[1]), np.int64), np.frombuffer(self.file.read(entry[1]), np.uint8)

    def take(self, symbol: int, newest: bool = False) -> Entries | None:
        """The oldest entries of ``symbol``, or the newest; None if there are none."""
        waiting = self.entries.get(symbol)
        if not waiting:
            return None
        taken, count = [], 0
        while waiting and count < BLOCK:
            taken.append(self._load(waiting.pop() if newest else waiting.popleft()))
            count += len(taken[-1][0])
        parts = taken[::-1] if newest else taken
        return np.concatenate([places for places, _ in parts]), np.concatenate([common for _, common in parts])


def _rising(text: np.ndarray) -> np.ndarray:
    """True for each suffix that is smaller than the next one, and for the last."""
    rising, ahead = np.ones(len(text), bool), True
    for end in range(len(text) - 1, 0, -BLOCK * 8):
        start = max(0, end - BLOCK * 8)
        step = text[start + 1:end + 1].astype(np.int64) - text[start:end]
        turn = np.minimum.accumulate(np.where(step != 0, np.arange(end - start), end - start)[::-1])[::-1]
        rising[start:end] = np.append(step > 0, ahead)[turn]
        ahead = rising[start]
    return rising


def _common(text: np.ndarray, left: np.ndarray, right: np.ndarray, cap: int) -> np.ndarray:
    """Length of the prefix that suffixes share, up to ``cap``."""
    found, active = np.full(len(left), cap, np.uint8), np.arange(len(left))
    for at in range(0, cap):
        a, b = left[active] + at, right[active] + at
        inside = np.maximum(a, b) < len(text)
        same = inside & (text[np.minimum(a, len(text) - 1)] == text[np.minimum(b, len(text) - 1)])
        found[active[~same]] = at
        active = active[same]
        if not len(active):
            break
    return found


def _lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first:last + 1]`` for each pair."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half, row = 1 << (len(table) - 1), table[-1]
        table.append(np.concatenate((np.minimum(row[:-half], row[half:]), row[-half:])))
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = np.stack(table)
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


def _sweep(text: np.ndarray, rising: np.ndarray, symbols: int, seeds: Callable[[int], Iterator[Entries]], upward: bool,
           cap: int, memory: int) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """All seeds and the suffixes that follow from them, in order, going up or down.

    ``cap`` 1 tells equal stretches from different ones; a larger ``cap``
    counts common prefixes up to it.
    """
    queue = DiskQueue(memory)
    since, reached = np.full(symbols, 255, np.uint8), np.zeros(symbols, bool)

    def induce(places: np.ndarray, common: np.ndarray) -> None:
        """Queue the predecessors of sorted suffixes that take their place from them."""
        before = places - 1
        ok = np.flatnonzero((places > 0) & (rising[before] != upward))
        first_symbols = text[before[ok]]
        order = np.argsort(first_symbols, kind="stable")
        at, own = ok[order], first_symbols[order].astype(np.int64)
        if len(at):
            head = np.append(True, own[1:] != own[:-1])
            start = np.where(head, 0, np.append(0, at[:-1] + 1))
            low = _lowest(common, start, at)
            low[head] = np.minimum(low[head], since[own[head]])
            if cap > 1:
                low = np.minimum(low, cap - 1) + np.uint8(1)
            low[head & ~reached[own]] = 0
            reached[own] = True
        np.minimum(since, common.min(), out=since)
        if len(at):
            tail = np.append(own[1:] != own[:-1], True)
            after = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(255))
            since[own[tail]] = after[at[tail] + 1]
            queue.push(own, before[at], low)

    for symbol in range(symbols) if upward else range(symbols - 1, -1, -1):
        last = None
        while entries := queue.take(symbol):
            last = entries[0][-1:]
            for at in range(0, len(entries[0]), BLOCK):
                induce(entries[0][at:at + BLOCK], entries[1][at:at + BLOCK])
            yield symbol, True, *entries
        opening = True
        for places, common in seeds(symbol):
            common = common.copy()
            if opening:
                common[0] = 0 if last is None or cap == 1 else _common(text, last, places[:1], cap)[0]
                opening = False
            for at in range(0, len(places), BLOCK):
                induce(places[at:at + BLOCK], common[at:at + BLOCK])
            yield symbol, False, places, common


def _from_seeds(text: np.ndarray, rising: np.ndarray, symbols: int, stars: np.ndarray, common: np.ndarray, cap: int,
                memory: int) -> Iterator[Entries]:
    """All suffixes but the last, largest first, from the sorted ones at the turns of the text."""
    bounds = np.searchsorted(text[stars], np.arange(symbols + 1))

    def turns(symbol: int) -> Iterator[Entries]:
        start, end = bounds[symbol], bounds[symbol + 1]
        if end > start:
            yield stars[start:end], common[start:end]

    falling = DiskQueue(memory)
    for symbol, induced, places, shared in _sweep(text, rising, symbols, turns, True, cap, memory):
        if induced:
            falling.push(np.full(len(places), symbol), places, shared)

    def downward(symbol: int) -> Iterator[Entries]:
        pending = 0
        while entries := falling.take(symbol, newest=True):
            places, shared = entries
            yield places[::-1], np.append(np.uint8(pending), shared[:0:-1])
            pending = shared[0]

    for _, _, places, shared in _sweep(text, rising, symbols, downward, False, cap, memory):
        yield places, shared


def _order_in_memory(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``names`` in order of their first ``depth`` names."""
    rank, step = names.astype(np.int64), 1
    while True:
        follow = np.zeros(len(rank), np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (rank.max() + 2) + follow
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.cumsum(np.append(0, ranked[1:] != ranked[:-1]))
        rank[order] = new
        step *= 2
        if new[-1] == len(rank) - 1 or step >= min(depth, len(rank)):
            return order


def _order(names: np.ndarray, depth: int, memory: int, names_in_memory: int) -> np.ndarray:
    """Suffixes of a text of names in order, by sorting them like any other text."""
    if len(names) <= names_in_memory:
        return _order_in_memory(names, depth)
    width = 1
    if names.max() >= MOST_SYMBOLS:
        base, width = int(np.ceil(np.sqrt(names.max() + 1.0))) + 1, 2
        names = np.append(np.stack((names[:-1] // base + 1, names[:-1] % base + 1), 1).ravel(), 0)
    found = [places[places % width == 0] for places, _ in sorted_suffixes(names, min(254, depth * width), memory, names_in_memory)]
    last = len(names) - 1
    return np.append(last, np.concatenate(found)[::-1]) // width


def sorted_suffixes(text: np.ndarray, cap: int, memory: int = QUEUE_BYTES,
                    names_in_memory: int = NAMES_IN_MEMORY) -> Iterator[Entries]:
    """Places of the suffixes of ``text``, largest first, and the prefix each shares with the one before.

    ``text`` holds non-negative integers and ends with its only 0.  Suffixes
    are told apart by their first ``cap`` symbols (254 at most), and common
    prefixes are counted up to it.  The last suffix is left out.
    """
    if len(text) < 2:
        return
    rising, symbols = _rising(text), int(text.max()) + 1
    stars = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    by_symbol = stars[np.argsort(text[stars], kind="stable")]
    is_star = np.zeros(len(text), bool)
    is_star[stars] = True
    named = np.zeros(len(text), np.int32)
    count = 0
    for places, same in _from_seeds(text, rising, symbols, by_symbol, np.ones(len(stars), np.uint8), 1, memory):
        differs = count + np.cumsum(same == 0)
        at = is_star[places]
        named[places[at]] = differs[at]
        count = int(differs[-1])
    names = named[stars[:-1]]
    _, names = np.unique(-names, return_inverse=True)
    names = np.append(names + 1, 0)
    stars = stars[_order(names, cap // 2 + 2, memory, names_in_memory)]
    common = np.append(np.uint8(0), _common(text, stars[:-1], stars[1:], cap))
    yield from _from_seeds(text, rising, symbols, stars, common, cap, memory)
