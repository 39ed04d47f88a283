"""One ready-to-run job per operator, each a function of the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import byte_pairs, filter_audit, html_text, licenses, mixing, pieces
from tillflow.llm import token_counts, top_products, toxicity, urls, vector_dedup, whitening
from tillflow.llm.tiles import is_usable
from tillflow.session import new_run_folder
from tillflow.sources.tables import read_table

# Host, path and verdict of the crawl's rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    """Read on the driver and sent to the tasks, so executors need no copy of the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def top_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products.top_products(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions and licence texts in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), "doc_id", "text")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, through a cache of counts that a caller may keep."""
    definition = _tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    cache = cache or new_run_folder(spark, "token-count-cache")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), "doc_id", "text", definition, cache)


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as fingerprints."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizers)
    return pieces.encode_round_trip(read_table(spark, folder, "documents"), "doc_id", "text", model)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, folder, "pages"), rules, "page_id", "url")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"), "page_id", "url", "html")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources at their target weights takes of every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), "doc_id", "text", "source")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that aren't held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.score_toxicity(documents, "doc_id", "text", labels, "toxic")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, for every order of the filters."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return filter_audit.audit_text_filters(documents, labels, "doc_id", "text", "source")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first eight principal components, each scaled to unit variance."""
    # Steps of 1/1024, so that all sums over the vectors are exact. A floor is a whole number even for
    # NaN and infinity, so vectors that hold these are left out before.
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double") + 100_000)
    steps = F.when(is_usable(F.col("embedding")), steps)
    vectors = read_table(spark, folder, "embeddings").select("vec_id", steps.alias("steps"))
    return whitening.whiten_vectors(vectors, "vec_id", "steps")


def byte_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded by byte-level merge ranks and decoded again, as fingerprints."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return byte_pairs.encode_round_trip(read_table(spark, folder, "documents"), "doc_id", "text", ranks)
