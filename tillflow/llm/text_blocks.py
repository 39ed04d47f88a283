"""Compare all texts of crowded buckets with each other, in blocks inside tasks.

The texts of a bucket are dealt to parts, and each part is packed into one row.
A task compares two parts by matrix products and returns only which groups its
links join, so neither pairs nor whole texts are ever rows of a table.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.shingles import ShingleWeights, mixed, shingled_chunks
from tillflow.session import materialize

# A part holds about so many texts, or fewer if they have more than so many shingles.
PART_TEXTS = 500
PART_SHINGLES = 2_000_000
SHINGLES_AT_ONCE = 2048

SHINGLED = T.StructType([T.StructField("size", T.LongType()), T.StructField("shingles", T.BinaryType()), T.StructField("counts", T.BinaryType())])
PACKED = "bucket long, part int, parts int, components binary, sizes binary, shingles binary, counts binary"
LINKS = T.StructType([T.StructField("first", T.LongType()), T.StructField("id", T.LongType())])


@F.arrow_udf(SHINGLED)
def packed_shingles(texts: pa.Array) -> pa.Array:
    """Each text's distinct shingles and how often it has them, as bytes."""
    sizes, shingles, counts = [], [], []
    for chunk in shingled_chunks(texts):
        ends = np.searchsorted(chunk.owner, np.arange(chunk.texts + 1))
        for start, end in zip(ends, ends[1:]):
            sizes.append(end - start)
            shingles.append(chunk.shingle[start:end].tobytes())
            counts.append(chunk.count[start:end].astype(np.int32).tobytes())
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(shingles, pa.binary()), pa.array(counts, pa.binary())], names=SHINGLED.fieldNames())


def _pack(members: pa.Table) -> pa.Table:
    """One row for all texts of a part."""
    row = {name: members.column(name)[:1] for name in ("bucket", "part", "parts")}
    for name, column in (("components", "component"), ("sizes", "size")):
        row[name] = pa.array([members.column(column).to_numpy().astype(np.int64).tobytes()])
    for name in ("shingles", "counts"):
        row[name] = pa.array([b"".join(members.column(name).to_pylist())])
    return pa.table(row)


class Part(NamedTuple):
    """The texts of a part: the group of each, and the shingles of all with the number of their text."""

    components: np.ndarray
    owner: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, row: dict[str, bytes], side: str, weights: ShingleWeights) -> Part:
        components, sizes, shingles = (np.frombuffer(row[side + name], kind) for name, kind in (("components", np.int64), ("sizes", np.int64), ("shingles", np.uint64)))
        counts = np.frombuffer(row[side + "counts"], np.int32)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # A shingle that a text has n times counts as n different ones, so that
        # two texts share as many of them as the one that has it less often.
        times = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        single = np.where(times > 0, mixed(np.repeat(shingles, counts) + (times.astype(np.uint64) << np.uint64(52))), np.repeat(shingles, counts))
        return cls(components, np.repeat(owner, counts), single, np.repeat(weights.of(shingles), counts))

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, len(self.components))


def similarities(a: Part, b: Part) -> np.ndarray:
    """The weighted Jaccard similarity of each text of one part with each of the other."""
    common = np.intersect1d(a.shingle, b.shingle)
    shared = np.zeros((len(a.components), len(b.components)))
    sides = []
    for part in (a, b):
        at = np.minimum(np.searchsorted(common, part.shingle), max(len(common) - 1, 0))
        held = np.flatnonzero(common[at] == part.shingle) if len(common) else np.zeros(0, int)
        order = held[np.argsort(at[held], kind="stable")]
        # A shingle has the same weight on both sides, so it enters the products once.
        sides.append((part.owner[order], at[order], part.weight[order] if part is a else np.ones(len(order))))
    for start in range(0, len(common), SHINGLES_AT_ONCE):
        products = []
        for (owner, at, value), part in zip(sides, (a, b)):
            some = slice(*np.searchsorted(at, [start, start + SHINGLES_AT_ONCE]))
            matrix = np.zeros((len(part.components), SHINGLES_AT_ONCE))
            matrix[owner[some], at[some] - start] = value[some]
            products.append(matrix)
        shared += products[0] @ products[1].T
    either = a.totals()[:, None] + b.totals()[None, :] - shared
    return np.divide(shared, either, out=np.ones_like(shared), where=either > 0)


def joined_components(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> set[tuple[int, int]]:
    """Few pairs of groups that are connected exactly as all ``linked`` texts of groups ``a`` and ``b`` are."""
    least_a, least_b, none = a, b, np.iinfo(np.int64).max
    while True:
        after_a = np.minimum(least_a, np.where(linked, least_b[None, :], none).min(axis=1, initial=none))
        after_b = np.minimum(least_b, np.where(linked, after_a[:, None], none).min(axis=0, initial=none))
        if (after_a == least_a).all() and (after_b == least_b).all():
            break
        least_a, least_b = after_a, after_b
    return {(int(x), int(y)) for group, least in ((a, least_a), (b, least_b)) for x, y in zip(group, least) if x != y}


def crossing_links(members: DataFrame, texts: DataFrame, weights: Broadcast, threshold: float, scratch: str) -> DataFrame:
    """Links that join the groups of all texts of a bucket which are similar enough but lie in different groups.

    ``members`` has ``bucket``, ``id`` and ``component``, ``texts`` has ``id`` and ``text``. Every
    pair of a bucket's texts is compared. A large bucket is split into parts, and
    each pair of parts is worked on by itself. Returns ``first`` and ``id``, groups
    that belong together.
    """
    members = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").join(members, "bucket")
    members = materialize(members.select("bucket", "id", "component"), f"{scratch}/members")
    needed = texts.join(members.select("id").distinct(), "id", "left_semi")
    shingled = materialize(needed.select("id", packed_shingles("text").alias("packed")).select("id", "packed.*"), f"{scratch}/shingled")
    load = F.greatest(F.count(F.lit(1)) / PART_TEXTS, F.sum("size") / PART_SHINGLES)
    parts = members.join(shingled.select("id", "size"), "id").groupBy("bucket").agg(F.ceil(load).cast("int").alias("parts"))
    dealt = members.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).join(shingled, "id")
    packed = materialize(dealt.groupBy("bucket", "part", "parts").applyInArrow(_pack, PACKED), f"{scratch}/packed")
    other = packed.drop("parts").toDF("bucket", "other_part", *[f"other_{name}" for name in ("components", "sizes", "shingles", "counts")])
    pairs = packed.withColumn("other_part", F.explode(F.sequence("part", F.col("parts") - 1))).join(other, ["bucket", "other_part"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                a, b = (Part.of(row, side, weights.value) for side in ("", "other_"))
                linked = (similarities(a, b) >= threshold) & (a.components[:, None] != b.components[None, :])
                found = sorted(joined_components(linked, a.components, b.components))
                columns = [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, names=LINKS.fieldNames())

    return materialize(pairs.drop("part", "other_part", "parts", "bucket").mapInArrow(compared, LINKS), f"{scratch}/links").distinct()
