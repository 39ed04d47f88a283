"""Count tokens once per distinct text and tokenizer, with a stored cache of counts.

Texts are looked up by digest in a cache table kept per tokenizer version. Only
texts that are missing are encoded, one document of each distinct text, and
their counts are appended, so later runs over a grown corpus pay for new texts
alone.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.word_memory import ENTRY_CHARACTERS
from tillflow.session import materialize, new_run_folder
from tillflow.sources.fs import has_data

COUNTS_SCHEMA = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("n_tokens", T.LongType())])

# Characters of the words whose counts a Python worker remembers before it starts afresh.
MEMO_CHARACTERS = 40_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, NULL taken as empty: the form in which a text is encoded."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class WordTokenCounter:
    """Counts the tokens of whole texts, remembering the counts of their words.

    Byte-level tokenizers of this kind first split a text, and no split part
    goes on past a space that follows a word. A text's count is therefore the
    sum over its words, each taken with the space before it. Texts in which a
    space follows other white space are encoded whole.
    """

    def __init__(self, definition: str):
        # Spark runs one task per core; the tokenizer's own threads would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word: dict[str, int | None] = {}
        self.held = 0

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        first, *words = text.split(" ")
        known = self.by_word
        new = list({w for w in words if w not in known})
        if new:
            if self.held > MEMO_CHARACTERS:
                known.clear()
                self.held = 0
                new = list(set(words))
            known.update(zip(new, self._encoded([" " + w for w in new])))
            known.update((w, None) for w in new if not w or w[-1].isspace())
            self.held += sum(map(len, new)) + ENTRY_CHARACTERS * len(new)
        if first[-1:].isspace() or not first and words:
            return self._encoded([text])[0]
        try:
            return self._encoded([first])[0] + sum(map(known.__getitem__, words))
        except TypeError:
            return self._encoded([text])[0]


@lru_cache(maxsize=2)
def _counter(definition: str) -> WordTokenCounter:
    return WordTokenCounter(definition)


def _token_count_function(spark: SparkSession, definition: str):
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(T.LongType())
    def n_tokens(texts: pa.Array) -> pa.Array:
        count = _counter(shared.value).count
        return pa.array([count(t.as_py() or "") for t in texts], pa.int64())

    return n_tokens


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The cached counts of one tokenizer version; empty if there are none yet.

    Two runs may have added the same text; each digest is returned once.
    """
    if not has_data(spark, folder):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, id_column: str, text_column: str, tokenizer_definition: str, cache: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text through the cache in the folder ``cache``.

    ``tokenizer_definition`` is the JSON text of a byte-level tokenizer; its
    digest names the cache's part for this version. Special strings inside a
    text count as the tokenizer itself treats them; no begin, end or padding
    tokens are added. Returns one row per input row, repeated rows included:
    the id, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``. NULL and empty
    texts have 0 tokens. Other columns play no part.
    """
    spark = documents.sparkSession
    scratch = new_run_folder(spark, "token-counts")
    version = hashlib.sha256(tokenizer_definition.encode()).hexdigest()
    counts_folder = f"{cache.rstrip('/')}/tokenizer={version}"
    text, document = F.col(text_column), F.col(id_column)

    rows = materialize(
        documents.select(
            document.alias("document"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text_digest(text).alias("digest")
        ),
        f"{scratch}/digests",
    )
    # One document stands for each missing text; the others of its copies, and
    # documents with a known text, are left out of the encoding. The list grows
    # with the documents, so it is always joined by a shuffle, never broadcast.
    missing = rows.join(read_counts(spark, counts_folder), "digest", "left_anti").groupBy("digest").agg(F.min("document").alias("document"))
    same = F.col("r.digest").eqNullSafe(F.col("m.digest")) & F.col("r.document").eqNullSafe(F.col("m.document"))
    left_out = materialize(
        rows.alias("r").join(missing.alias("m"), same, "left_anti").select(F.col("document").alias("skip"), F.col("digest").alias("skip_digest")),
        f"{scratch}/left-out",
    )
    n_tokens = _token_count_function(spark, tokenizer_definition)
    (
        documents.select(document.alias("document"), text.alias("text"), text_digest(text).alias("digest"))
        .join(left_out.hint("merge"), F.col("document").eqNullSafe(F.col("skip")) & (F.col("digest") == F.col("skip_digest")), "left_anti")
        .select("digest", n_tokens("text").alias("n_tokens"))
        .write.mode("append")
        .parquet(counts_folder)
    )
    return rows.join(read_counts(spark, counts_folder), "digest").select(
        F.col("document").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
