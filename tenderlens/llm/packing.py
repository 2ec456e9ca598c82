"""Packing documents into training sequences of a fixed length with no waste.

Each document is cut into pieces of the full length and a rest. The rests are packed
by minimum bin slack: a sequence starts with the longest rest that waits, and a
subset-sum table over the remaining lengths, one bit per reachable sum, finds the
rests that fill it closest to capacity; walking back through the table gives how
many of each length to take. Should the closest fill leave a gap, the next rest is
cut to close it. What is left at the end of a partition goes into sequences whose
lengths are powers of two, which need no padding either.

Every partition packs its own documents, so nothing is shuffled and a lost task is
simply run again with the same result. Null and empty texts are documents of one
token, the end mark. Repeated rows are packed like any others; a null doc_id is kept.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlens.llm.word_table import no_cycles, once_per_worker, shared_file
from tenderlens.sources.tables import read_table

SEQUENCE = 2048
END = 1
#: rests that wait in a partition before sequences are filled from them
WAITING = 1024
ID_BYTES = 4
#: bytes of text whose new words are encoded together
TOGETHER = 1_000_000
#: bytes of words whose ids a worker keeps
WORD_BYTES = 12_000_000
#: the tokenizer's own split of lower-case text, and the letters and signs it holds good for
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
LATIN = regex.compile(r"[!-~\u00C0-\u012F]+").fullmatch


class WordIds:
    """Token ids of texts by a tokenizer that never merges across white space.

    The ids of words and of their parts are kept in one table, up to a bound: a part is a
    word of its own. The tokenizer encodes the new ones of many texts at once.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = WORD_BYTES):
        self.tokenizer, self.max_bytes, self.held = tokenizer, max_bytes, 0
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian bytes."""
        block, size = [], 0
        for text in texts:
            block.append((text or "").encode())
            size += len(block[-1])
            if size > TOGETHER:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)

    @no_cycles()
    def _encode(self, texts: list[bytes]) -> Iterator[bytes]:
        if self.held > self.max_bytes:
            self.known, self.held = {}, 0
        split = [text.split() for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        lacking = [at for at, ids in enumerate(found) if None in ids]
        new = {word for at in lacking for word, ids in zip(split[at], found[at]) if ids is None}
        cuts = {word: self.cut(word) for word in new}
        parts = list({part for cut in cuts.values() for part in cut}.difference(self.known))
        encodings = self.tokenizer.encode_batch_fast(list(map(bytes.decode, parts)), add_special_tokens=False)
        for part, encoding in zip(parts, encodings):
            ids = encoding.ids
            self.known[part] = pack_ids(f"<{len(ids)}I", *ids)
            self.held += len(part)
        for word, cut in cuts.items():
            if word not in self.known:
                self.known[word] = b"".join(map(self.known.__getitem__, cut))
                self.held += len(word)
        for at in lacking:
            found[at] = [self.known[word] if ids is None else ids for word, ids in zip(split[at], found[at])]
        return map(b"".join, found)

    @staticmethod
    def cut(word: bytes) -> list[bytes]:
        """The parts of a word that the tokenizer encodes one by one. Words beyond Latin
        letters, which it may compose anew, and special tokens are left whole."""
        if word.isalpha():  # ASCII letters only
            return [word.lower()]
        text = word.decode()
        return [part.encode() for part in PARTS(text.lower())] if LATIN(text) and "<|" not in text else [word]


def closest_fill(waiting: dict[int, list], room: int) -> dict[int, int]:
    """How many of each waiting length to take for the largest sum within ``room``."""
    within = (1 << (room + 1)) - 1
    reachable, steps = 1, []
    for length in sorted(waiting, reverse=True):
        if length > room:
            continue
        before, copies = reachable, len(waiting[length])
        block = 1
        while copies:
            block = min(block, copies)
            reachable |= (reachable << block * length) & within
            copies -= block
            block *= 2
        steps.append((length, before))
        if reachable >> room:
            break
    total, taken = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


class Packer:
    """Collects pieces of documents and puts out full sequences."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list] = defaultdict(list)
        self.count = 0
        self.rows: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        tokens = len(ids) // ID_BYTES
        whole = tokens - tokens % self.capacity
        for start in range(0, whole, self.capacity):
            self.put([(doc, start, tokens, ids[start * ID_BYTES : (start + self.capacity) * ID_BYTES])])
        if whole < tokens:
            self.wait((doc, whole, tokens, ids[whole * ID_BYTES :]))
        while self.count > WAITING:
            self.fill(self.capacity)

    def wait(self, piece: tuple) -> None:
        self.waiting[len(piece[3]) // ID_BYTES].append(piece)
        self.count += 1

    def take(self, length: int) -> tuple:
        self.count -= 1
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        return piece

    def fill(self, capacity: int) -> None:
        """One sequence of ``capacity`` tokens out of what is waiting."""
        pieces, room = [], capacity
        longest = max((n for n in self.waiting if n <= room), default=None)
        if longest:
            pieces.append(self.take(longest))
            room -= longest
        for length, n in closest_fill(self.waiting, room).items():
            pieces += [self.take(length) for _ in range(n)]
            room -= n * length
        if room and self.waiting:
            doc, start, tokens, ids = self.take(max(self.waiting))
            pieces.append((doc, start, tokens, ids[: room * ID_BYTES]))
            self.wait((doc, start + room, tokens, ids[room * ID_BYTES :]))
        self.put(pieces)

    def finish(self) -> None:
        left = sum(n * len(pieces) for n, pieces in self.waiting.items())
        while left:
            size = min(self.capacity, 1 << left.bit_length() - 1)
            self.fill(size)
            left -= size

    def put(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, ids in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc, start, length, zlib.crc32(ids), tokens, self.sequence, offset))
            offset += length
        self.sequence += 1


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(
    documents: DataFrame, tokenizer: Broadcast, capacity: int = SEQUENCE, end: int = END, word_bytes: int = WORD_BYTES
) -> DataFrame:
    """The pieces of every row of ``documents`` (doc_id, text) and their places in sequences.

    ``tokenizer``: a tokenizer file shared with the workers. Each document's ids are
    followed by the id ``end``; every id lies in exactly one piece. A smaller ``word_bytes``
    takes less memory and more time, and gives the same result.
    """
    key = "word ids", uuid.uuid4()
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    mark = np.array([end], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = once_per_worker(key, lambda: WordIds(Tokenizer.from_str(tokenizer.value.decode()), word_bytes))
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(names)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(texts)):
                packer.add(doc, ids + mark)
            yield packed()
        packer.finish()
        yield packed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_partition, SCHEMA)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    tokenizer = shared_file(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer)
