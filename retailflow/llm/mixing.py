"""Mix sources to target weights with a low-discrepancy schedule.

The words of a source, its documents shuffled, are cut into blocks of equal
length. Slot i of the mix goes to the source whose interval of the cumulative
weights holds the golden-ratio point frac(i * phi), so every stretch of the mix
has nearly the target shares. A slot's rank among its source's slots names the
block that fills it; after the last block the source starts over.

Ranks and running sums are taken in two steps, within small ranges and over the
ranges' totals, so a source that holds most of the corpus is spread like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.columns import NOT_SPACE, SPACE, running_sum, stored, words

WEIGHTS = (5.0, 2.0, 1.0)
#: Words in a block.
BLOCK = 256
#: Documents, and slots, that are ranked together in one range.
RANGE = 2048
#: Cells in which slots meet the sources' intervals.
CELLS = 4096
#: The source table is broadcast up to so many sources, and joined by a shuffle beyond.
SMALL = 20_000

# frac(2**20 * phi) and frac(phi) for phi = (sqrt(5) - 1) / 2, from exact integers: a
# product with the slot number alone would lose the fraction of late slots.
_SCALE = 1 << 128
_PHI = (math.isqrt(5 * _SCALE * _SCALE) - _SCALE) // 2
_HIGH, _LOW = (_PHI * (1 << 20) % _SCALE) / _SCALE, _PHI / _SCALE


def golden_point(slot: Column) -> Column:
    high, low = F.shiftright(slot, 20), slot % (1 << 20)
    return (high * F.lit(_HIGH) + low * F.lit(_LOW)) % 1.0


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take of each source.

    Sources in code point order, NULL last, get the weights in turn and split
    ``share`` of all words by them. None gives more than ``most`` times its own
    words: with sources ordered by the level at which each is exhausted, the final
    level is the first that the next source can bear.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (((turn - 1) % len(weights)) + 1).cast("int"))
    # One row per source from here on.
    ordered = sizes.select("*", turn.alias("source_id"), weight.cast("double").alias("weight"))
    full = F.col("source_size") * most
    by_level = Window.orderBy(full / F.col("weight"), "source_id")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    left = total - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = ordered.withColumn("level", left / open_weight)
    bearable = F.max(F.when(F.col("level") <= full / F.col("weight"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.least(full, F.coalesce(bearable, F.lit(float("inf"))) * F.col("weight")))


def schedule(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """The mix's slots: slot, source_id, pass, block and the words [first, last) taken of the source."""
    size, target = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / block)
    passes = F.floor(target / size)
    needed = passes * blocks + F.ceil((target - passes * size) / block)
    wanted = sources.where("source_size > 0").select("source_id", "source_size", target.alias("take"),
                                                     blocks.alias("blocks"), needed.alias("needed"))
    count, slots = wanted.agg(F.count("*"), F.coalesce(F.sum("needed"), F.lit(0))).first()
    # Golden-ratio counts differ from exact shares by O(log slots); spare slots cover that.
    spare = 4 + 2 * math.ceil(math.log2(slots + 2))
    slots += spare * count
    upto = F.sum(F.col("needed") + spare).over(Window.orderBy("source_id")) / F.lit(float(max(slots, 1)))
    spans = wanted.withColumn("hi", F.when(F.col("source_id") == F.max("source_id").over(Window.partitionBy()), 2.0)
                              .otherwise(upto))
    spans = spans.withColumn("lo", F.lag("hi", 1, 0.0).over(Window.orderBy("source_id")))
    cells = spans.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("lo") * CELLS), F.floor(F.least("hi", F.lit(1.0)) * CELLS))))
    cells = F.broadcast(cells) if count <= SMALL else cells
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("point"))
    placed = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
              .where("point >= lo and point < hi")
              .select("slot", "source_id", "source_size", "take", "blocks", F.floor(F.col("slot") / RANGE).alias("range")))
    ranked = running_sum(placed, "source_id", F.lit(1), ["slot"], "rank")
    turn, block_no = F.floor(F.col("rank") / F.col("blocks")), F.col("rank") % F.col("blocks")
    taken_before = turn * F.col("source_size") + block_no * block
    last = F.least((block_no + 1) * block, F.col("source_size"), block_no * block + F.col("take") - taken_before)
    return (ranked.select("slot", "source_id", turn.alias("pass"), block_no.alias("block"),
                          (block_no * block).alias("first"), last.alias("last")).where("last > first"))


def mix(documents: DataFrame, size: Column, source: str = "source", key: str = "doc_id",
        weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0, block: int = BLOCK) -> DataFrame:
    """One row per document: ``document`` (all its columns), size, source_size, target, taken.

    ``taken`` counts the words that the schedule takes of the document, repeats
    included; per source they sum to the target, rounded. Documents without words
    are kept with taken 0. Repeated rows are separate documents; a NULL source is a
    source of its own. The shuffle follows a hash of ``key``, so reruns agree.
    """
    table = stored(documents.select(
        F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"), F.col(source).alias("source"),
        size.cast("long").alias("size"), F.xxhash64(F.col(key), F.lit("mix")).alias("hash")), "mix-documents")
    totals = table.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = stored(source_targets(totals, weights, share, most), "mix-sources")
    small = F.broadcast(sources) if sources.count() <= SMALL else sources
    slots = schedule(sources, block)

    chance = F.shiftrightunsigned("hash", 11) / float(1 << 53)
    rows = (table.select("row", "source", "size", "hash").alias("d")
            .join(small.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("row", "source_id", "size", "hash",
                    F.floor(chance * F.ceil(F.col("documents") / RANGE)).alias("range")))
    placed = running_sum(rows, "source_id", F.col("size"), ["hash", "size", "row"], "at").where("size > 0")
    pieces = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))))
    overlap = F.least(F.col("at") + F.col("size"), "last") - F.greatest("at", "first")
    taken = (pieces.join(slots, ["source_id", "block"]).groupBy("row")
             .agg(F.sum(F.greatest(overlap, F.lit(0))).alias("taken")))
    return (table.join(taken, "row", "left").alias("d")
            .join(small.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("document", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(documents: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: a row per pass over a document, with the documents' columns.

    A source's target ends within one document, whose last copy keeps only its
    first words, white space included.
    """
    mixed = mix(documents, F.size(words(F.col(text))), **options)
    left = F.col("taken") - F.col("pass") * F.col("size")
    body = F.col("document")[text]
    pieces = F.split(body, f"(?<={SPACE})(?={NOT_SPACE})")
    head = F.array_join(F.slice(pieces, F.lit(1), left.cast("int") + body.rlike("^" + SPACE).cast("int")), "")
    copies = (mixed.where("taken > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))))
              .select("document", F.when(left < F.col("size"), head).otherwise(body).alias("mixed_text")))
    return copies.select(F.col("document").withField(text, F.col("mixed_text")).alias("document")).select("document.*")
