"""Mix sources to target weights with Pareto order sampling.

The words of a source that must grow or shrink by the factor r are expected r
times in the mix. The whole part of r is certain for each document; the rest c is
left to one further draw, in which longer documents have better chances. For
that draw the documents of a source are ranked by random odds over inclusion
odds, (u / (1 - u)) / (p / (1 - p)), and taken in rank order until the source's
words reach its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.dimensional import dense_keys
from tillflow.session import materialize, new_run_folder

WORD = r"[^\x20\x09-\x0D]+"

# The source weights, given out in the order of the source names and repeated.
WEIGHT_CYCLE = (1, 2, 3)
MAX_COPIES = 3

# Documents per rank cell. The cell in which a source reaches its target is
# filled document by document; all others are taken or left whole.
CELL_DOCUMENTS = 2000


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space and the five ASCII controls from tab to carriage return; NULL has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, scratch: str) -> DataFrame:
    """Each source's target share of all words.

    ``sizes`` has one row per source: ``source``, ``source_size`` and
    ``documents``. Sources in code point order, NULL last, weigh 1, 2, 3 and so
    on again. A target stops at three times its source's size; the excess is
    shared among the others by weight until none is above.
    """
    order = [F.asc_nulls_last("source")]
    ranked = dense_keys(sizes, order, "position", f"{scratch}/source-order")
    cycle = F.array(*[F.lit(w) for w in WEIGHT_CYCLE])
    weighed = materialize(
        ranked.select("source", "source_size", "documents", F.get(cycle, ((F.col("position") - 1) % len(WEIGHT_CYCLE)).cast("int")).alias("weight")),
        f"{scratch}/source-weights",
    )
    limit = F.col("source_size") * MAX_COPIES
    total, = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()
    # Words per unit of weight among the sources that aren't at their limit; it
    # only rises, so each pass settles further sources and the loop ends.
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        settled, weight = weighed.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        raised = (total - settled) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return weighed.select(
        "source", "source_size", "documents", F.least(limit.cast("double"), F.col("weight") * F.lit(float(level))).alias("target")
    )


def inclusion(chance: Column, size: Column, mean_size: Column, mean_growth: Column) -> Column:
    """A document's inclusion probability, between 0 and 1 and growing with its size.

    It lies around ``chance``, by at most half of ``chance * (1 - chance)``. As
    ``mean_growth`` is the mean of :func:`growth` over the source's words, the
    words expected are ``chance`` times the source's, whatever its sizes.
    """
    return chance * (1 + (1 - chance) * (growth(size, mean_size) - mean_growth) / 2)


def growth(size: Column, mean_size: Column) -> Column:
    """From 0 for an empty document through a half for one of mean size towards 1."""
    return F.coalesce(F.try_divide(size, size + mean_size), F.lit(0.0))


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _uniform(document: Column, seed: int) -> Column:
    """A draw from the open interval (0, 1) that depends on the id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(document, F.lit(seed)), 12).cast("double") + 0.5) / F.lit(float(2**52))


class Mix:
    """The decisions of one mix: how often each document of each source is taken.

    ``sized`` holds one row per document: ``document`` (its id), ``source`` and
    ``size`` in words. Both resulting tables are stored in ``scratch``.
    Documents that share an id share their draw.
    """

    def __init__(self, spark: SparkSession, sized: DataFrame, seed: int = 17, scratch: str | None = None):
        scratch = scratch or new_run_folder(spark, "mix")
        self.seed = seed
        sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
        targets = source_targets(sizes, scratch).select(
            "source",
            "source_size",
            "target",
            F.floor(factor).alias("certain"),
            (factor - F.floor(factor)).alias("chance"),
            F.ceil(F.col("documents") / CELL_DOCUMENTS).alias("cells"),
            (F.col("source_size") / F.col("documents")).alias("mean_size"),
        )
        targets = materialize(targets, f"{scratch}/means")
        same = F.col("source").eqNullSafe(F.col("of"))
        grown = F.sum(growth(F.col("size"), F.col("mean_size")) * F.col("size"))
        # Rounded, as the last digits of a sum depend on its order.
        mean_growth = F.coalesce(F.round(F.try_divide(grown, F.sum("size")), 9), F.lit(0.0)).alias("mean_growth")
        means = sized.join(targets.select(F.col("source").alias("of"), "mean_size"), same).groupBy("of").agg(mean_growth)
        targets = materialize(targets.join(means, same).drop("of"), f"{scratch}/targets")

        drawn = self._draws(sized, targets)
        cells = drawn.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
        through = Window.partitionBy("source").orderBy("cell")
        reached = (
            cells.withColumn("before", F.sum("cell_size").over(through) - F.col("cell_size"))
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("room", F.col("target") - F.col("certain") * F.col("source_size") - F.col("before"))
            .filter(F.col("room") >= 0)
            .groupBy("source")
            .agg(F.max_by(F.struct("cell", "room"), "cell").alias("last"))
            .select(F.col("source").alias("of_last"), F.col("last.cell").alias("last_cell"), F.col("last.room").alias("room"))
        )
        self.sources = materialize(
            targets.join(reached, F.col("source").eqNullSafe(F.col("of_last")), "left").drop("of_last"), f"{scratch}/sources"
        )
        self.chosen = materialize(self._fill(self._draws(sized, self.sources)), f"{scratch}/last-cells")

    def _draws(self, documents: DataFrame, sources: DataFrame) -> DataFrame:
        """Add each document's source row, its draw and its rank cell.

        The inclusion odds of a source's documents are between half and twice those
        of its ``chance``. Taken relative to these, the rank turns back into a number
        between 0 and 1 of which no step holds over twice its share of the
        documents. Equal steps so cut the rank order into cells of at most about
        twice ``CELL_DOCUMENTS``.
        """
        named = sources.withColumnRenamed("source", "source_name")
        return (
            documents.join(named, F.col("source").eqNullSafe(F.col("source_name")))
            .drop("source_name")
            .withColumn("inclusion", inclusion(F.col("chance"), F.col("size"), F.col("mean_size"), F.col("mean_growth")))
            .withColumn("rank", F.when(F.col("chance") > 0, F.try_divide(_odds(_uniform(F.col("document"), self.seed)), _odds(F.col("inclusion")))))
            .withColumn("relative", F.coalesce(F.col("rank") * _odds(F.col("chance")), F.lit(0.0)))
            .withColumn("cell", F.floor(F.col("relative") / (1 + F.col("relative")) * F.col("cells")))
        )

    @staticmethod
    def _fill(drawn: DataFrame) -> DataFrame:
        """Documents taken from each source's last cell: in rank order, each that still fits."""
        ranked = (
            drawn.filter((F.col("cell") == F.col("last_cell")) & (F.col("chance") > 0))
            .groupBy("source")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "document", "size"))).alias("ranked"), F.first("room").alias("room"))
        )
        start = F.struct(F.col("room").alias("room"), F.expr("slice(ranked, 1, 0)").alias("taken"))
        filled = F.aggregate(
            "ranked",
            start,
            lambda state, x: F.when(
                x["size"] <= state["room"],
                F.struct((state["room"] - x["size"]).alias("room"), F.concat(state["taken"], F.array(x)).alias("taken")),
            ).otherwise(state),
        )
        return (
            ranked.select("source", F.explode(filled["taken"]["document"]).alias("document"))
            .distinct()
            .select(F.col("source").alias("chosen_source"), F.col("document").alias("chosen_document"))
        )

    def copies(self, documents: DataFrame) -> DataFrame:
        """Add ``copies``, how often the mix takes the document, to rows with ``document``, ``source`` and ``size``.

        The source's ``source_size`` and ``target`` are added too.
        """
        same = F.col("source").eqNullSafe(F.col("chosen_source")) & F.col("document").eqNullSafe(F.col("chosen_document"))
        extra = (F.col("cell") < F.col("last_cell")) | F.col("chosen").isNotNull()
        added = ["source_size", "target", (F.col("certain") + F.when(extra & (F.col("chance") > 0), 1).otherwise(0)).alias("copies")]
        kept = documents.columns
        return (
            self._draws(documents, self.sources)
            .join(self.chosen.withColumn("chosen", F.lit(True)), same, "left")
            .select(*kept, *added)
        )


def mix_sources(documents: DataFrame, id_column: str, text_column: str, source_column: str, seed: int = 17) -> DataFrame:
    """Report what a mix of all documents takes of each.

    Returns one row per document: its id, ``size`` in words (NULL text: 0),
    ``source_size``, ``target`` of its source and ``taken``, the words the mix
    takes of it, repeats counted. NULL is a source of its own. The same input
    and seed give the same mix at any partitioning. Other columns play no part.
    """
    spark = documents.sparkSession
    scratch = new_run_folder(spark, "mix")
    sized = materialize(
        documents.select(
            F.col(id_column).alias("document"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size")
        ),
        f"{scratch}/sizes",
    )
    mixed = Mix(spark, sized, seed, scratch).copies(sized)
    return mixed.select(
        F.col("document").alias(id_column), "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def repeat_to_mix(documents: DataFrame, id_column: str, text_column: str, source_column: str, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with."""
    spark = documents.sparkSession
    scratch = new_run_folder(spark, "mix")
    keys = [F.col(id_column).alias("document"), F.col(source_column).alias("source")]
    keys.append(word_count(F.col(text_column)).alias("size"))
    sized = materialize(documents.select(*keys), f"{scratch}/sizes")
    rows = documents.select(F.struct("*").alias("row"), *keys)
    mixed = Mix(spark, sized, seed, scratch).copies(rows)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
