"""Byte-level BPE as a finite-state transducer, and its streaming decoder.

A sequence of tokens is the BPE encoding of its bytes exactly when every two
neighbours are (merging their joined bytes gives the two back). So the last token
of each prefix follows from the last tokens of shorter prefixes, and the encoder is
a transducer that reads one byte at a time. Its state holds the bytes since the
last settled token; once all ways to go on share a first token, that token is
emitted, at the latest after as many bytes as the longest vocabulary entry has.
A move between states is made once texts have asked for it a few times, and kept; until
then a search over the same pairs of neighbours finishes the piece.

Null texts encode as no tokens. Ids decode to the same text; invalid UTF-8 decodes
to replacement characters. Other columns are neither read nor changed.
"""

from __future__ import annotations

import codecs
import os
from base64 import b64decode
from collections.abc import Iterable, Iterator
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.word_table import no_cycles, once_per_worker, shared_file
from tenderlens.sources.tables import read_table

#: The published split pattern of the rank files; merges never cross a match.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_STATES = 150_000
MOST_BYTES = 4_000_000
#: how often texts ask for a move before it is made; making one costs as much as a search for several tokens
WORTH_A_MOVE = 8
#: bytes by which the longest token at a place is looked up
HEAD = 6


def parse_ranks(file: bytes) -> dict[bytes, int]:
    """Token bytes to rank in rank order, from lines of a base64 token and its rank."""
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
    return dict(sorted(ranks.items(), key=lambda entry: entry[1]))


class Transducer:
    """Encodes pieces of text by the ranks of a byte-level BPE vocabulary.

    A state has the bytes since the last settled token and the paths that can still
    go on: where the next token would start, and the tokens up to there, of which the
    first is the settled one. Its name is (settled token, bytes), which decide the rest.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.prefixes = {t[:n] for t in ranks for n in range(len(t))}
        #: for each token, the longest shorter one that it begins with; empty if there is none
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in ranks), b"") for t in ranks}
        self.edges: tuple[dict, dict] = {}, {}
        self._start_anew()

    def _start_anew(self) -> None:
        """States are numbered; state 0 has read nothing."""
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.heads: dict[bytes, bytes] = {}
        self.numbers: dict[tuple[bytes, bytes], int] = {(b"", b""): 0}
        self.states: list[tuple[bytes, list[tuple[int, tuple[bytes, ...]]]]] = [(b"", [(0, (b"",))])]
        self.moves: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.asked: dict[int, int] = {}  # how often, by state * 256 + byte

    def split(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge made ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of ``token`` while it is merged together,
        each with the rank of the merge that absorbs it."""
        known = self.edges[side].get(token)
        if known is None:
            known = self.edges[side][token] = [(token, float("inf"))]
            if len(token) > 1:
                (part, _), *smaller = self.edge(self.split(token)[side], side)
                known += [(part, self.ranks[token]), *smaller]
        return known

    def fit(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can follow ``left``: no merge across their border comes
        before the merges that build them. Of equal merges the leftmost comes first."""
        known = self.fits.get((left, right))
        if known is None:
            known = not left or not any(
                (rank := self.ranks.get(a + b)) is not None and rank < until_a and rank <= until_b
                for a, until_a in self.edge(left, 1)
                for b, until_b in self.edge(right, 0)
            )
            self.fits[left, right] = known
        return known

    def move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Reads one byte: the next state, and the tokens that every path shares."""
        read, paths = self.states[state]
        read += bytes((byte,))
        on = [path for path in paths if read[path[0] :] in self.prefixes]
        for start, tokens in paths:
            token = read[start:]
            if token in self.ranks and self.fit(tokens[-1], token):
                on.append((len(read), (*tokens, token)))
                break
        shared = on[0][1]
        if len(on) > 1:
            first, last = min(tokens for _, tokens in on), max(tokens for _, tokens in on)
            same = 0
            while same < len(first) and first[same] == last[same]:
                same += 1
            shared = first[:same]
        cut = sum(map(len, shared[1:]))
        name = shared[-1], read[cut:]
        to = self.numbers.get(name)
        if to is None:
            to = self.numbers[name] = len(self.states)
            kept = len(shared) - 1
            self.states.append((name[1], [(start - cut, tokens[kept:]) for start, tokens in on]))
            self.moves.append({})
            whole = next((tokens for start, tokens in on if start == len(read)), shared)
            self.ends.append([self.ranks[token] for token in whole[kept + 1 :]])
        self.moves[state][byte] = found = to, tuple(map(self.ranks.__getitem__, shared[1:]))
        return found

    def longest(self, text: bytes, at: int) -> bytes:
        """The longest token that starts at a place; kept for what the next few bytes decide."""
        head = text[at : at + HEAD]
        found = self.heads.get(head)
        if found is None:
            prefixes, ranks, end, size = self.prefixes, self.ranks, at + 1, len(text)
            while end < size and text[at:end] in prefixes:
                end += 1
            while text[at:end] not in ranks:
                end -= 1
            found = text[at:end]
            if len(head) < HEAD or head not in prefixes:  # no longer token can start like this
                self.heads[head] = found
        return found

    def search(self, settled: bytes, text: bytes) -> list[int]:
        """Encodes ``text`` after a settled token by trying the longest tokens first.
        A place that leads nowhere is never tried again, as only one path reaches it."""
        ranks, fits, shorter, longest, size = self.ranks, self.fits, self.shorter, self.longest, len(text)
        known, heads = fits.get, self.heads.get
        path, last, at, dead = [], settled, 0, set()
        while at < size:
            token = heads(text[at : at + HEAD]) or longest(text, at)
            while True:
                while token:
                    fit = known((last, token))
                    if (self.fit(last, token) if fit is None else fit) and at + len(token) not in dead:
                        break
                    token = shorter[token]
                if token:
                    break
                dead.add(at)
                at -= len(last)
                token = shorter[path.pop()]
                last = path[-1] if path else settled
            path.append(token)
            last = token
            at += len(token)
        return [ranks[token] for token in path]

    def encode(self, piece: bytes) -> list[int]:
        if max(len(self.states), len(self.heads), len(self.asked)) > MOST_STATES or len(self.fits) > 4 * MOST_STATES:
            self._start_anew()
        state, out, moves, asked = 0, [], self.moves, self.asked
        for at, byte in enumerate(piece):
            found = moves[state].get(byte)
            if found is None:
                times = asked[state << 8 | byte] = asked.get(state << 8 | byte, 0) + 1
                if times < WORTH_A_MOVE:
                    settled = self.states[state][1][0][1][0]
                    return out + self.search(settled, self.states[state][0] + piece[at:])
                found = self.move(state, byte)
            state, tokens = found
            if tokens:
                out += tokens
        return out + self.ends[state]


class Encoder(dict):
    """Encodes whole texts; keeps the ids of the pieces it has met, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.tokens = list(ranks)
        self.transducer, self.pieces, self.held = Transducer(ranks), regex.compile(SPLIT).findall, 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode())
        ids = pack_ids(f"={len(ids)}i", *ids)
        if self.held > MOST_BYTES:
            self.clear()
            self.held = 0
        self.held += len(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), np.int32)


def decode_stream(ids: Iterable[np.ndarray], tokens: list[bytes]) -> Iterator[str]:
    """Text for ids that arrive in blocks; a character split between tokens or blocks
    waits in the decoder's UTF-8 state until its last byte arrives."""
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for block in ids:
        yield utf8.decode(b"".join(map(tokens.__getitem__, block.tolist())))
    yield utf8.decode(b"", True)


def _arrays(lists: pa.Array) -> Iterator[np.ndarray]:
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def _encoder(ranks: Broadcast) -> Encoder:
    return once_per_worker(ranks.value, lambda: Encoder(parse_ranks(ranks.value)))


def _encode(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    with no_cycles():
        ids = [encoder.encode(text.as_py() or "") for text in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def _decode(lists: pa.Array, tokens: list[bytes], block: int = 4096) -> pa.Array:
    blocks = ((a[i : i + block] for i in range(0, len(a), block)) for a in _arrays(lists))
    return pa.array(("".join(decode_stream(b, tokens)) for b in blocks), pa.string())


def encoded(text: str | Column, ranks: Broadcast) -> Column:
    """The token ids of each text. ``ranks``: a rank file shared with the workers."""
    encode = F.arrow_udf(lambda texts: _encode(texts, _encoder(ranks)), "array<int>")
    # Spark repeats a deterministic function for each use of its result.
    return encode.asNondeterministic()(text)


def decoded(ids: str | Column, ranks: Broadcast) -> Column:
    """The text of each list of token ids, decoded in blocks."""
    return F.arrow_udf(lambda lists: _decode(lists, _encoder(ranks).tokens), "string")(ids)


def round_trip(text: str | Column, ranks: Broadcast) -> Column:
    """Each text's token ids (``ids``) and the text decoded from them (``decoded``).

    One worker does both, where ``decoded(encoded(...))`` keeps two of them, each with its
    own table of pieces.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        ids = _encode(texts, encoder)
        return pa.StructArray.from_arrays([ids, _decode(ids, encoder.tokens)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests.

    Equal digests of ``decoded`` and the source text show that nothing was lost.
    """
    ranks = shared_file(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents")
    both = docs.select("doc_id", round_trip("text", ranks).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
