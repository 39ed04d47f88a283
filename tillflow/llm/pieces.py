"""Encode and decode text with a merge-type SentencePiece model, exactly and without the merge queue.

The merge procedure gives each text one sequence of pieces, and a sequence is
that one if every two neighbours in it would stay apart when merged on their
own. The encoder therefore walks the text, takes the longest piece that the
automaton finds at each position, and steps back to a shorter one whenever the
piece doesn't go with the one before it or only leads to a position that
failed before.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.word_memory import WordMemory

SPACE = "▁"

# Characters of words whose ids a Python worker remembers (about 300,000 words),
# and piece pairs whose compatibility it remembers before it starts afresh.
MEMO_CHARACTERS = 14_000_000
MEMO_PAIRS = 300_000

ENCODED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


class PieceCodec:
    """Encoder and decoder for the vocabulary of one SentencePiece merge model.

    The model must escape spaces, put one before the text, leave the text
    otherwise unchanged, fall back to bytes, and hold no piece with a space
    after another character, as merge models trained on words do.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.surface: dict[int, str] = {}
        self.byte_ids: dict[int, int] = {}
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i)):
                self.ids[piece], self.scores[piece], self.surface[i] = i, vocabulary.get_score(i), piece
        if vocabulary.normalize("a  b") != f"{SPACE}a{SPACE}{SPACE}b" or len(self.byte_ids) != 256:
            raise ValueError("the model must keep spaces, put one before the text and fall back to bytes")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model holds pieces that reach over a space")
        self.byte_values = {i: b for b, i in self.byte_ids.items()}
        # Characters that no merge has touched are tokens as well.
        self.tokens = ahocorasick.Automaton()
        for token in {*self.ids, *(c for piece in self.ids for c in piece)}:
            if self._merged(token) == [token]:
                self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        # Characters that stand next to each other in some piece; text can be cut between all others.
        self.joined = {piece[k : k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = WordMemory(self._word, MEMO_CHARACTERS)

    def _merged(self, text: str) -> list[str]:
        """The merge procedure itself, for short texts: the best-scored neighbours merge first, the leftmost of equals."""
        symbols = list(text)
        while True:
            best = max(
                ((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores), default=None
            )
            if best is None:
                return symbols
            k = -best[1]
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' joint text gives the two tokens again."""
        pair = (left, right)
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= MEMO_PAIRS:
                self.pairs.clear()
            found = self.pairs[pair] = self._merged(left + right) == [left, right]
        return found

    def _matches(self, text: str) -> list[list[str]]:
        """For each position the tokens that start there, the shortest first."""
        at: list[list[str]] = [[] for _ in text]
        for end, token in self.tokens.iter(text):
            at[end + 1 - len(token)].append(token)
        # A character that no piece holds stands for itself.
        return [found or [text[k]] for k, found in enumerate(at)]

    def tokenize(self, text: str) -> list[str]:
        """Split an escaped text into the tokens that the merge procedure would leave."""
        matches = self._matches(text)
        taken: list[str] = []
        at, failed = 0, 0  # failed: a bit for each position from which no way leads to the end
        pairs, size = self.pairs, len(text)
        while at < size:
            options = matches[at]
            before = taken[-1] if taken else ""
            while options:
                token = options.pop()  # the longest that is left
                if failed >> at + len(token) & 1:
                    continue
                apart = pairs.get((before, token)) if before else True
                if apart or apart is None and self._apart(before, token):
                    taken.append(token)
                    at += len(token)
                    break
            else:
                if not taken:
                    raise ValueError("the vocabulary can't encode this text by merges")
                failed |= 1 << at
                at -= len(taken.pop())
        return taken

    def _word(self, word: str) -> tuple[str, str]:
        """Ids, joined by commas, and decoded text of a word with its leading space."""
        stem = self.words.known(word[:-1]) if (SPACE + word)[-2:] not in self.joined else None
        if stem:  # only a mark was added to a known word
            mark = self._token_ids(word[-1])
            return f"{stem[0]},{','.join(map(str, mark))}", stem[1] + self._surface(mark)
        coded = [i for token in self.tokenize(SPACE + word) for i in self._token_ids(token)]
        return ",".join(map(str, coded)), self._surface(coded)

    def _token_ids(self, token: str) -> list[int]:
        return [self.ids[token]] if token in self.ids else [self.byte_ids[b] for b in token.encode()]

    def _surface(self, ids: list[int]) -> str:
        parts = (bytes([self.byte_values[i]]) if i in self.byte_values else self.surface[i].replace(SPACE, " ").encode() for i in ids)
        return b"".join(parts).decode("utf-8", "replace")

    def _words_of(self, text: str) -> list[str]:
        """Cut before each run of spaces; every word leaves out the first space of its run."""
        words = text.replace(SPACE, " ").split(" ")
        if "" not in words:
            return words
        return [run[1:].replace(" ", SPACE) for run in re.findall(" +[^ ]*", " " + " ".join(words))]

    def encode_and_decode(self, text: str) -> tuple[str, str]:
        """The ids of a text, joined by commas, and the text that they decode to."""
        if not text:
            return "", ""
        ids, surfaces = zip(*map(self.words.__getitem__, self._words_of(text)))
        return ",".join(ids), "".join(surfaces)[1:]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin and end ids."""
        ids = self.encode_and_decode(text)[0]
        return [int(i) for i in ids.split(",")] if ids else []

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        return self._surface(ids).removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def piece_ids_function(spark: SparkSession, model: bytes):
    """A column function from text to its ids as an array and the SHA-256 of the text decoded from them.

    NULL and empty texts have no ids.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_sha256", T.StringType())]))
    def piece_ids(texts: pa.Array) -> pa.Array:
        encode_and_decode = _codec(shared.value).encode_and_decode
        ids, digests = [], []
        for t in texts:
            joined, decoded = encode_and_decode(t.as_py() or "")
            # Kept as 32-bit arrays: lists of Python numbers take nine times the memory.
            ids.append(np.fromstring(joined, np.int32, sep=","))
            digests.append(_digest(decoded))
        starts = np.cumsum([0, *map(len, ids)])
        lists = pa.LargeListArray.from_arrays(starts, pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))).cast(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([lists, pa.array(digests, pa.string())], names=["ids", "decoded_sha256"])

    return piece_ids


def encode_round_trip(documents: DataFrame, id_column: str, text_column: str, model: bytes) -> DataFrame:
    """Encode every whole text, decode it again, and fingerprint both results.

    Returns one row per input row, repeated rows included: the id, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``
    (of the decoded text in UTF-8). NULL is taken as an empty text, which has no
    ids. Other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ENCODED)
    def coded(texts: pa.Array) -> pa.Array:
        encode_and_decode = _codec(shared.value).encode_and_decode
        counts, ids_digests, text_digests = [], [], []
        for t in texts:
            ids, decoded = encode_and_decode(t.as_py() or "")
            counts.append(ids.count(",") + 1 if ids else 0)
            ids_digests.append(_digest(ids))
            text_digests.append(_digest(decoded))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
            names=ENCODED.fieldNames(),
        )

    return documents.select(F.col(id_column).alias(id_column), coded(F.col(text_column)).alias("coded")).select(id_column, "coded.*")
