"""Counts word-piece tokens without cutting texts into pieces.

Greedy tokenizers take the longest vocabulary entry at each place. The automaton here is
a trie of the vocabulary with failure links: when a word leaves the trie, the link leads to
the place where the rest of what was read continues, and carries the number of tokens
that the greedy choice takes off on the way. So each character is read once, whatever
the tokens' lengths.

Words begin with the vocabulary's word mark. A character that is no entry counts as its
UTF-8 bytes. Null and empty texts have no words and no tokens. Repeated rows are each counted.
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tenderlens.llm.word_table import WordTable, once_per_worker
from tenderlens.sources.tables import read_table

START = "▁"


class TokenCounter:
    """A trie whose node 0 is the root; ``links`` and ``popped`` say how a node gives way."""

    def __init__(self, vocabulary: Iterable[str]):
        self.moves: list[dict[str, int]] = [{}]
        tokens = {token: 1 for token in vocabulary}
        for char in {char for token in tokens for char in token}:
            tokens.setdefault(char, len(char.encode()))
        costs = [0]
        for token, cost in tokens.items():
            node = 0
            for char in token:
                if char not in self.moves[node]:
                    self.moves[node][char] = len(self.moves)
                    self.moves.append({})
                    costs.append(0)
                node = self.moves[node][char]
            costs[node] = cost
        self.links, self.popped = [0] * len(costs), [0] * len(costs)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for char, node in self.moves[parent].items():
                waiting.append(node)
                if costs[node]:  # all that was read is a token
                    self.popped[node] = costs[node]
                else:
                    self.links[node], self.popped[node] = self.give_way(parent, char)

    def give_way(self, node: int, char: str) -> tuple[int, int]:
        """Takes tokens off what ``node`` stands for until ``char`` can follow."""
        count = self.popped[node]
        node = self.links[node]
        while char not in self.moves[node]:
            count += self.popped[node]
            node = self.links[node]
        return self.moves[node][char], count

    def count(self, word: str) -> int:
        node = total = 0
        for char in START + word:
            if char in self.moves[node]:
                node = self.moves[node][char]
            elif char in self.moves[0]:
                node, taken = self.give_way(node, char)
                total += taken
            else:
                total += self.rest(node) + len(char.encode())
                node = 0
        return total + self.rest(node)

    def rest(self, node: int) -> int:
        """The tokens of all that was read since the last one was taken off."""
        total = 0
        while node:
            total += self.popped[node]
            node = self.links[node]
        return total


def token_counts(text: str | Column, vocabulary: list[str]) -> Column:
    """A struct of n_words and n_tokens for each text."""
    shared, key = SparkContext.getOrCreate().broadcast(vocabulary), ("token counter", uuid.uuid4())

    def table() -> WordTable:
        count = TokenCounter(shared.value).count
        return WordTable(lambda word: count(word.decode()), 1, np.int64)

    @F.arrow_udf("n_words long, n_tokens long")
    def compute(texts: pa.Array) -> pa.Array:
        words = once_per_worker(key, table)
        found = [words.of((t or "").encode().split()) for t in texts.to_pylist()]
        sizes, totals = [len(f) for f in found], [int(f.sum()) for f in found]
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], ["n_words", "n_tokens"]
        )

    return compute(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    file = SentencePieceProcessor(model_file=f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    special = (file.is_byte, file.is_control, file.is_unknown)
    vocabulary = [file.id_to_piece(i) for i in range(file.get_piece_size()) if not any(is_(i) for is_ in special)]
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_counts("text", vocabulary).alias("c")).select("doc_id", "c.*")
