"""Encoders, counters and language models against plain restatements and exact round trips."""

import itertools
import math
import os
import random
import tracemalloc
import weakref

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderlens.llm import byte_bpe, language_id, lattice_lm, packing, quality_rules, simhash, token_lengths, word_table
from tenderlens.llm.word_table import once_per_worker, shared_file

TEXTS = [None, "", " ", "a", "the cat's 12 hats  \n\n go", "naïve Ünicode 世界 🎉", "x" * 3000, "same text", "same text"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens string")


def test_transducer_equals_tiktoken():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = byte_bpe.Encoder(ranks), random.Random(3)
    made = ["".join(draw.choices("aeinst th\n 12é世🎉-'s", k=draw.randint(0, 40))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made + made[:500]:
        ids = encoder.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        for block in (1, 7):
            pieces = (ids[i : i + block] for i in range(0, len(ids), block))
            assert "".join(byte_bpe.decode_stream(pieces, encoder.tokens)) == text


def test_moves_are_made_for_beginnings_that_recur_only():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        transducer, draw = byte_bpe.Transducer(byte_bpe.parse_ranks(file.read())), random.Random(4)
    made = ["".join(draw.choices("abcdefghijklmnop", k=9)).encode() for _ in range(2000)]
    for piece in made:
        transducer.encode(b" th" + piece)
    assert 3 < len(transducer.states) < len(made) / 5


def test_token_counts_equal_greedy_matching():
    vocabulary = ["▁", "▁a", "▁ab", "a", "b", "abc", "bcd", "cde", "▁abcx", "é"]
    counter, draw = token_lengths.TokenCounter(vocabulary), random.Random(5)

    def greedy(word):
        text, at, count = "▁" + word, 0, 0
        while at < len(text):
            longest = max((len(t) for t in vocabulary if text.startswith(t, at)), default=0)
            count += 1 if longest else len(text[at].encode())
            at += longest or 1
        return count

    for _ in range(5000):
        word = "".join(draw.choices("abcdexé世", k=draw.randint(0, 9)))
        assert counter.count(word) == greedy(word), word


def test_code_lengths_are_a_distribution():
    tree = language_id.context_tree({b"the": 3, b"then": 1, b"toe": 2})
    for context in (b" ", b" th", b"the", b"zz"):
        total = sum(2 ** -language_id.code_length(tree, context, byte) for byte in range(256))
        assert total == pytest.approx(1)


def test_texts_take_the_sum_of_their_bytes_code_lengths(monkeypatch):
    monkeypatch.setattr(language_id, "WINDOWS", 5)  # made small, so that a worker forgets what it kept
    trees = {"en": language_id.context_tree({b"the": 3, b"then": 1}), "de": language_id.context_tree({b"das": 2, b"den": 1})}
    scorer = language_id.LanguageScorer(trees)
    for text in ("the den", "then das x", "é the"):
        bits = []
        for tree in trees.values():
            coded = [b" " + word + b" " for word in text.encode().split()]
            bits.append(sum(language_id.code_length(tree, w[max(0, i - 4) : i], w[i]) for w in coded for i in range(1, len(w))))
        lang, score = scorer.predict(text)
        assert lang == list(trees)[bits.index(min(bits))]
        assert score == pytest.approx(1 / sum(2 ** (min(bits) - b) for b in bits), rel=1e-4)


def test_languages_are_told_apart(spark):
    english, german = "the house and the garden of this man", "das haus und der garten von diesem mann"
    learned = spark.createDataFrame([("en", english), ("de", german), (None, "x"), ("de", None)], "lang string, text string")
    docs = documents(spark, ["the man and this house", "der mann und das haus", "123 !", None, ""])
    found = docs.select("doc_id", language_id.predicted_language("text", language_id.train(learned)).alias("p"))
    assert [r.p.lang for r in found.orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert language_id.train(learned.limit(0)) == {}
    assert language_id.keep_known_languages(docs.limit(0)).columns == docs.columns


def test_lattice_adds_up_all_segmentations():
    chances = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.2, "ab": 0.1, "▁ab": 0.05} | {f"<0x{b:02X}>": 0.001 for b in range(256)}
    lattice = lattice_lm.Lattice({piece: math.log(p) for piece, p in chances.items()})
    ways = 0.05 + 0.2 * 0.2 + 0.1 * 0.1 + 0.1 * 0.1 * 0.2
    assert lattice.log_probability("ab") == pytest.approx(math.log(ways))
    uses = dict.fromkeys(chances, 0.0)
    lattice.add_uses("ab", uses)
    assert uses["▁ab"] == pytest.approx(0.05 / ways)
    assert lattice.log_probability("é") == pytest.approx(math.log(0.1 * 0.001**2))


def test_words_go_through_their_lattices_together(monkeypatch):
    monkeypatch.setattr(lattice_lm, "CELLS", 64)  # made small, so that the words take several blocks
    chances = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.2, "ab": 0.1, "bab": 0.05} | {f"<0x{b:02X}>": 0.001 for b in range(256)}
    lattice, draw = lattice_lm.Lattice({piece: math.log(p) for piece, p in chances.items()}), random.Random(6)

    def total(text):
        """Over all segmentations, one after another."""
        if not text:
            return 1.0
        ways = sum(p * total(text[len(piece) :]) for piece, p in chances.items() if text.startswith(piece))
        return ways + (0.001 ** len(text[0].encode()) * total(text[1:]) if text[0] not in chances else 0)

    words = ["", "\0", "a\0b", *("".join(draw.choices("abé世", k=draw.randint(0, 9))) for _ in range(200))]
    assert lattice.log_probabilities(words).tolist() == pytest.approx([math.log(total("▁" + word)) for word in words])
    assert lattice.log_probabilities([]).tolist() == []
    uses = lattice.expected_uses(words)
    spelled = sum(uses.get(f"<0x{byte:02X}>", 0) for byte in range(256))
    assert spelled == pytest.approx(sum(len(char.encode()) for word in words for char in word if char not in "ab"))


def test_pieces_are_fitted_on_every_distinct_word(spark):
    words = [f"{i:x}" for i in range(24_000)]
    pieces = dict.fromkeys(["▁", *"0123456789abcdef", "5d", "▁5d", "dbf", *(f"<0x{b:02X}>" for b in range(256))], math.log(1 / 276))
    counts = spark.createDataFrame([(w, 1) for w in ["", *words]], "word string, n long")
    expected = pieces
    for _ in range(lattice_lm.ROUNDS):
        lattice, uses = lattice_lm.Lattice(expected), dict.fromkeys(pieces, 0.0)
        for word in words:
            lattice.add_uses(word, uses)
        total = sum(uses.values()) + 0.1 * len(uses)
        expected = {piece: math.log((n + 0.1) / total) for piece, n in uses.items()}
    assert lattice_lm.fit_pieces(counts, pieces) == pytest.approx(expected)
    assert lattice_lm.fit_pieces(counts.limit(0), pieces).keys() == pieces.keys()


def test_base_scores_equal_counts(spark):
    docs = documents(spark, TEXTS).drop("n_tokens")
    pieces = lattice_lm.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in lattice_lm.score_texts(docs, docs, pieces).collect()}
    words = [(t or "").encode().lower().split() + [b""] for t in TEXTS]
    flat = [w for ws in words for w in ws]
    for i, own in enumerate(words):
        base = sum(math.log10((flat.count(w) + 1) / (len(flat) + len(set(flat)) + 1)) for w in own)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), len(own), len(flat))
        assert found[i].score < 0


def test_packing_keeps_every_token(spark):
    tokenizer = packing.shared_file(tokenizer_file("word_bpe_49k.json"))
    draw = random.Random(1)
    texts = TEXTS + [" ".join(draw.choices(["Cat", "dog's", "naïve,", "世界"], k=draw.randint(1, 90))) for _ in range(200)]
    rows = packing.pack(documents(spark, texts), tokenizer, capacity=64).collect()
    known = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    sizes = [len(known.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts]
    for i, size in enumerate(sizes):
        at = 0
        for start, length in sorted((r.start, r.length) for r in rows if r.doc_id == i):
            assert start == at
            at += length
        assert at == size
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack(documents(spark, texts).where(F.lit(False)), tokenizer).count() == 0


def test_round_trip_of_a_column(spark):
    ranks = shared_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [None, "", "a b", "a b", "na\u00efve \U0001f600\n\n  x", "long" * 5000]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    both = rows.select("text", byte_bpe.round_trip("text", ranks).alias("both")).select("text", "both.*")
    apart = rows.select("text", byte_bpe.encoded("text", ranks).alias("ids"))
    apart = apart.select("text", "ids", byte_bpe.decoded("ids", ranks).alias("decoded"))
    found = both.collect()
    assert [row.decoded for row in found] == [text or "" for text in texts]
    assert found == apart.collect()


def test_a_worker_frees_the_former_table():
    trees = {"en": language_id.context_tree({b"word": 1})}
    former = weakref.ref(once_per_worker("first", lambda: language_id.LanguageScorer(trees)))
    assert former() is not None
    once_per_worker("second", dict)
    assert former() is None


@pytest.mark.parametrize("column", [simhash.fingerprints, quality_rules.text_counts])
def test_stages_without_tables_free_those_of_earlier_ones(monkeypatch, column):
    run_by_workers = []
    monkeypatch.setattr(F, "arrow_udf", lambda kinds: lambda function: run_by_workers.append(function) or str)
    column("text")
    once_per_worker("earlier", dict)
    assert len(run_by_workers[0](pa.array(["a b c", None]))) == 2
    assert not word_table._held


def test_words_that_are_their_own_part_are_kept_once():
    words = packing.WordIds(Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")))
    text = " ".join("".join(letters) for letters in itertools.product("abcdefgh", repeat=5))
    tracemalloc.start()
    for _ in words.encode([text]):
        pass
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 170 * 8**5
