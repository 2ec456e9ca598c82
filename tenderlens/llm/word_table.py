"""Measures of words, computed once per distinct word and worker process."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext


class WordTable(dict):
    """Maps a word to its row in ``rows``; an unseen word is measured and added.

    Natural text repeats its words, so per-word work costs a dictionary lookup
    for nine words in ten. The table starts anew once its words pass ``max_bytes``,
    which bounds its memory on any corpus.
    """

    def __init__(self, measure: Callable, width: int, dtype=np.float64, max_bytes: int = 7_000_000):
        super().__init__()
        self.measure, self.max_bytes, self.held = measure, max_bytes, 0
        self.rows = np.empty((1024, width), dtype)

    def __missing__(self, word) -> int:
        at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[at] = self.measure(word)
        self[word] = at
        self.held += len(word)
        return at

    def of(self, words: Sequence) -> np.ndarray:
        """One row per word, in order."""
        if self.held > self.max_bytes:
            self.clear()
            self.held = 0
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[at]


class JointWordTable(WordTable):
    """A word table whose ``measure`` takes the unseen words of a call together, as a list,
    and returns a row for each."""

    def of(self, words: Sequence) -> np.ndarray:
        if self.held > self.max_bytes:
            self.clear()
            self.held = 0
        unseen = list(set(words).difference(self))
        if unseen:
            first, end = len(self), len(self) + len(unseen)
            if end > len(self.rows):
                longer = np.empty((max(end, 2 * len(self.rows)), self.rows.shape[1]), self.rows.dtype)
                longer[:first] = self.rows[:first]
                self.rows = longer
            self.rows[first:end] = self.measure(unseen)
            self.update(zip(unseen, range(first, end)))
            self.held += sum(map(len, unseen))
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[at]


@contextmanager
def no_cycles() -> Iterator[None]:
    """Rests the garbage collector over code that makes many objects but no cycles."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


_held: dict = {}


def _release() -> None:
    _held.clear()
    gc.unfreeze()  # a former table may refer to itself; only the collector frees it then
    gc.collect()
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()  # hands freed memory back, which allocators would keep


def free_tables() -> None:
    """Frees what an earlier stage's ``once_per_worker`` left in this worker process."""
    if _held:
        _release()


def once_per_worker(key, make: Callable):
    """What ``make()`` returned for ``key``; a worker process keeps the latest only."""
    if key not in _held:
        _release()
        _held[key] = make()
        gc.freeze()  # it stays, so the garbage collector need not look at it again
    return _held[key]


def shared_file(path: str) -> Broadcast:
    """The bytes of a vocabulary file (a few MB), sent to each executor once."""
    return SparkContext.getOrCreate().broadcast(Path(path).read_bytes())
