"""Byte-level merges against the tiktoken library."""

import os
import random
from hashlib import sha256

import pytest

from tillflow.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, encode_round_trip, later_letters, read_ranks
from tillflow.llm.word_memory import ENTRY_CHARACTERS, WordMemory

TEXTS = [
    "", " ", "a  b", "\n \n x", "it's 12,345.00 don't", "\x00é①𝄞", "日本語テキスト", "ελληνικά русский", "<|endoftext|> a<|endoftext|>b",
    "a  b\x1c c", "def f(x):\n        return   x\n", "x" * 3000, "ab" * 4000 + "c", "՘a ࢏࢏1 \U00011de1",
]


def ranks_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_ranks(ranks_file()), marks=later_letters())


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_file()), special_tokens={})


def test_ids_equal_the_library(codec, library):
    rng = random.Random(4)
    pieces = ["the", "ing", " un", "é", "中", "a", "b", "  ", "\n", "1", "'s", ".", "ﬁ", "zzz", "𝄞"]
    texts = TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randrange(80))) for _ in range(3000)]
    for text in texts:
        ids = library.encode_ordinary(text)
        assert codec.encode(text) == ids, repr(text)
        assert codec.decode(ids) == text.encode()


def test_a_very_long_part(codec, library):
    part = "".join(random.Random(1).choice("etaoinsh") for _ in range(60_000))
    assert codec.encode(part) == library.encode_ordinary(part)


def test_merges_of_odd_ranks():
    """Ranks in no useful order: a merge may create pairs of a lower rank than its own."""
    import tiktoken

    rng = random.Random(9)
    for _ in range(200):
        longer = list({"".join(rng.choice("abc") for _ in range(rng.randrange(2, 5))).encode() for _ in range(12)})
        ranks = {bytes([b]): b for b in range(256)} | {token: 256 + 70 * k for k, token in enumerate(longer)}
        ours, theirs = BytePairCodec(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        text = "".join(rng.choice("abc") for _ in range(40))
        assert ours.encode(text) == theirs.encode_ordinary(text)


def test_round_trip_rows(spark):
    rows = [(0, None, "x", 1), (1, "", "x", 1), (2, "a b", "x", 1), (2, "a b", "x", 1), (None, "<|endoftext|>", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids_sha256 string, n_tokens int")
    found = encode_round_trip(documents, "doc_id", "text", ranks_file()).collect()
    none = sha256(b"").hexdigest()
    assert [tuple(r) for r in found[:2]] == [(0, 0, none, none), (1, 0, none, none)]
    assert found[2] == found[3] and found[2].n_tokens == 2 and found[2].decoded_sha256 == sha256(b"a b").hexdigest()
    assert found[2].ids_sha256 == sha256((64).to_bytes(4, "little") + (275).to_bytes(4, "little")).hexdigest()
    assert found[4].doc_id is None and found[4].n_tokens > 1
    assert encode_round_trip(documents.limit(0), "doc_id", "text", ranks_file()).count() == 0


def test_word_memory_is_bounded_by_characters():
    size = lambda words: sum(len(w) + ENTRY_CHARACTERS for w in words)
    memory = WordMemory(len, characters=5000, longest=50)
    for k in range(3000):
        for word in (str(k) * (k % 20 + 1), "often"):
            assert memory[word] == len(word)
            assert memory.held == size(memory) <= 2500 and size(memory.older) <= 2500
            assert max(map(len, [*memory, *memory.older])) <= 50
    memory.compute = None
    assert memory["often"] == 5
