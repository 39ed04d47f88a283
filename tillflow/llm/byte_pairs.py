"""Encode and decode text with byte-level merge ranks, in near-linear time for parts of any length.

A text is split by a pattern, and the bytes of each part are merged pair by
pair, the lowest rank first. The positions of all pairs wait in one bucket per
rank. A bitmap of bitmaps marks the ranks in use, so the next one is found by
looking for the lowest set bit of a few words, however long the part is. Pairs
that a merge nearby has changed stay in their bucket and are skipped later.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.word_memory import WordMemory

# The split pattern of the vocabularies: contractions, words, numbers, other marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words of 256 bits: two levels of them mark up to 65,536 ranks in use, and longer
# vocabularies only lengthen the upper level's one word.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
BITS = [1 << k for k in range(WORD_MASK + 1)]

CODED = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def read_ranks(file: bytes) -> dict[bytes, int]:
    """The merge ranks of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def later_letters() -> str:
    """Letters and digits that the splitting library used here knows, but not the one that defines the encoding.

    The two follow different editions of Unicode. Such characters count as
    marks in the split.
    """
    import regex
    import tiktoken

    bytes_alone = {bytes([b]): b for b in range(256)}
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    later = set()
    for kind in (r"\p{L}", r"\p{N}"):
        defining = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=bytes_alone, special_tokens={})
        known = defining.decode_bytes(defining.encode_ordinary(characters)).decode()
        later |= set(regex.findall(kind, characters)) - set(known)
    return "".join(sorted(later))


class BytePairCodec:
    """Encoder and decoder for the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, marks: str = ""):
        """``marks`` are letters and digits that the split must treat as marks."""
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Empty between two parts.
        self.buckets: list[list[int]] = [[] for _ in range(max(self.tokens) + 1)]
        self.words = [0] * ((len(self.buckets) >> WORD_BITS) + 1)
        self.parts = regex.compile(pattern)
        self.marks = frozenset(marks)
        self.as_marks = dict.fromkeys(map(ord, marks), "¦")
        self.memory = WordMemory(self._coded)

    def split(self, text: str) -> list[str]:
        if text.isascii() or self.marks.isdisjoint(text):
            return self.parts.findall(text)
        spans = (part.span() for part in self.parts.finditer(text.translate(self.as_marks)))
        return [text[start:end] for start, end in spans]

    def merge(self, part: bytes) -> list[int]:
        """The ids of one part of a text."""
        if part in self.ranks:
            return [self.ranks[part]]
        rank_of, buckets, words, size = self.ranks.get, self.buckets, self.words, len(part)
        # A token is known by its first byte. The words have a bit for each rank
        # with waiting positions, and ``in_use`` has one for each word that isn't 0.
        following = list(range(1, size + 2))
        before = list(range(-1, size))
        pair_rank: list[int | None] = [None] * (size + 1)
        changed, in_use = range(size - 1), 0
        while changed or in_use:
            for at in changed:
                middle = following[at]
                rank = pair_rank[at] = rank_of(part[at : following[middle]]) if middle < size else None
                if rank is not None:
                    bucket = buckets[rank]
                    if bucket:
                        heappush(bucket, at)
                    else:
                        bucket.append(at)
                        words[rank >> WORD_BITS] |= BITS[rank & WORD_MASK]
                        in_use |= 1 << (rank >> WORD_BITS)
            changed = ()
            if not in_use:
                break
            word = (in_use & -in_use).bit_length() - 1
            lowest = words[word] & -words[word]
            rank = (word << WORD_BITS) + lowest.bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                words[word] ^= lowest
                if not words[word]:
                    in_use ^= 1 << word
            if pair_rank[at] == rank:  # else one of the two has been merged with another neighbour
                taken = following[at]
                pair_rank[taken] = None
                following[at] = following[taken]
                before[following[at]] = at
                changed = (at, before[at]) if at else (at,)
        ids, at = [], 0
        while at < size:
            ids.append(self.ranks[part[at : following[at]]])
            at = following[at]
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for part in self.split(text) for i in self.merge(part.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _coded(self, part: str) -> tuple[bytes, bytes]:
        ids = self.merge(part.encode())
        return struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)

    def encode_and_decode(self, text: str) -> tuple[bytes, bytes]:
        """The ids of a text as little-endian 32-bit numbers, and the bytes that they decode to."""
        if not text:
            return b"", b""
        ids, decoded = zip(*map(self.memory.__getitem__, self.split(text)))
        return b"".join(ids), b"".join(decoded)


@lru_cache(maxsize=2)
def _codec(ranks_file: bytes, pattern: str, marks: str) -> BytePairCodec:
    return BytePairCodec(read_ranks(ranks_file), pattern, marks)


def encode_round_trip(documents: DataFrame, id_column: str, text_column: str, ranks_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text, decode it again, and fingerprint both results.

    Returns one row per input row, repeated rows included: the id, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit numbers) and
    ``decoded_sha256`` (of the decoded bytes). Strings of special tokens are
    ordinary text. NULL is taken as an empty text, which has no ids. Other
    columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks_file, pattern, later_letters()))

    @F.arrow_udf(CODED)
    def coded(texts: pa.Array) -> pa.Array:
        encode_and_decode = _codec(*shared.value).encode_and_decode
        rows = []
        for text in texts:
            ids, decoded = encode_and_decode(text.as_py() or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))], names=CODED.fieldNames()
        )

    return documents.select(F.col(id_column).alias(id_column), coded(F.col(text_column)).alias("coded")).select(id_column, "coded.*")
