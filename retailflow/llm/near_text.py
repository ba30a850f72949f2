"""Near-duplicate texts by an LSH forest over MinHash signatures.

A signature is dealt to several trees; a tree's label is a short list of minima. In
each tree the labels are sorted, and texts with the longest common prefix stand next
to each other. Where few texts share a prefix, neighbours need only that prefix in
common; dense regions are told apart by the deeper part of the label, so the depth
follows the region. Where more texts share a prefix than have neighbours, each is also
compared with the most typical of them, and then with all that are still apart from it.
Equal shingle sets are merged before, and every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored
from retailflow.llm.components import components
from retailflow.llm.rolling import BASE, Stretches, mix

#: Trees, minima in a label, and minima that neighbours must share.
TREES, DEPTH, SHARED = 24, 8, 4
#: Neighbours in sorted order that each text is compared with, on one side.
NEIGHBOURS = 4
#: Shingles in a block of crowded texts, and how many are compared at a time.
BLOCK, COLUMNS = 1 << 18, 2048
#: Words in a shingle, and the similarity in percent from which texts are linked.
SHINGLE, SIMILAR = 5, 80

_RANDOM = np.random.default_rng(20240229)
_ODD = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
_FLIP = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; fewer words than ``size`` make one shingle."""
    data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    words = Stretches(data)(starts, ends)
    count = max(1, len(words) - size + 1)
    joined = np.zeros(count, dtype=np.uint64)
    for i in range(min(size, len(words))):
        joined = mix(joined * BASE + words[i:i + count])
    return np.unique(joined)


def labels(hashes: np.ndarray) -> np.ndarray:
    """The minima of all trees, one row per tree."""
    low = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
    for part in range(0, len(short), 256):
        np.minimum(low, ((short[part:part + 256] ^ _FLIP) * _ODD).min(axis=0), out=low)
    return low.reshape(TREES, DEPTH)


SKETCH = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,labels:binary>"


def sketches(documents: DataFrame, size: int, text: str, key: str) -> DataFrame:
    """row, key, text, ``document`` (all columns) and the sketch: the number of shingles,
    a 128-bit digest of their set, and the trees' labels."""
    @F.pandas_udf(SKETCH)
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch:
                found = shingles(body, size)
                digest = [int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (found, mix(found))]
                rows.append((len(found), *digest, labels(found).astype(">u4").tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "labels"])

    return documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"),
                            F.col(key).alias("key"), sketch(F.col(text)).alias("sketch")).select("*", "sketch.*").drop("sketch")


def neighbours(sets: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of rows: neighbours in some tree's order with a common prefix.

    The order is global: ranges of labels go to tasks, so a dense region is split.
    Beyond the neighbours, each text is paired with the first of its run of equal
    labels, which ties together groups wider than the neighbourhood.
    """
    width = 4 * DEPTH
    trees = sets.select("row", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("labels", t * width + 1, F.lit(width)))))
    ordered = (trees.select(F.col("pos").alias("tree"), F.col("col").alias("label"), "row")
               .repartitionByRange("tree", "label", "row").sortWithinPartitions("tree", "label", "row"))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = first = None
        for batch in batches:
            now = pd.concat([last, batch], ignore_index=True) if last is not None else batch
            old = 0 if last is None else len(last)
            names = np.frombuffer(b"".join(now["label"]), dtype=np.uint8).reshape(-1, width)
            tree, row = now["tree"].to_numpy(), now["row"].to_numpy()
            found = []
            for step in range(1, NEIGHBOURS + 1):
                same = (names[step:, :4 * SHARED] == names[:-step, :4 * SHARED]).all(axis=1) & (tree[step:] == tree[:-step])
                at = np.flatnonzero(same) + step
                at = at[at >= old]
                found.append((row[at], row[at - step]))
            new_run = np.ones(len(now), dtype=bool)
            new_run[1:] = (names[1:] != names[:-1]).any(axis=1) | (tree[1:] != tree[:-1])
            heads = row[np.maximum.accumulate(np.where(new_run, np.arange(len(now)), 0))]
            if first is not None:
                going_on = np.cumsum(new_run) == 1
                heads = np.where(going_on, first, heads)
            found.append((row[old:], heads[old:]))
            keep = min(NEIGHBOURS, len(now))
            last, first = now.iloc[-keep:], heads[-keep]
            a, b = (np.concatenate(side) for side in zip(*found))
            yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})[a != b].drop_duplicates()

    return ordered.mapInPandas(pairs, "a bigint, b bigint").distinct()


def crowds(sets: DataFrame) -> DataFrame:
    """(bucket, row, hub): the texts that share a prefix in some tree with more
    texts than have neighbours.

    The hub is the bucket's most typical text, the one that shares most prefixes with others.
    An original shares them with nearly all its edited copies, however little these have in
    common with each other.
    """
    prefix = lambda t: F.xxhash64(t, F.substring("labels", t * (4 * DEPTH) + 1, F.lit(4 * SHARED)))
    members = sets.select("row", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), prefix)).alias("bucket"))
    wide = members.groupBy("bucket").agg(F.count("*").alias("width")).where(F.col("width") > NEIGHBOURS + 1)
    crowded = stored(members.join(wide, "bucket"), "near-crowds")
    typical = crowded.groupBy("row").agg(F.sum("width").alias("shared"))
    hubs = crowded.join(typical, "row").groupBy("bucket").agg(F.max(F.struct("shared", "row")).alias("hub"))
    return stored(crowded.join(hubs, "bucket").select("bucket", "row", "hub"), "near-hubs")


def apart(crowded: DataFrame, joined: DataFrame, texts: DataFrame, size: int, similar: int) -> DataFrame:
    """All links (a, b) between texts of one bucket that are in different components.

    A bucket is split by length, as similar texts have similar lengths, and then into blocks of bounded size.
    Blocks are compared two at a time, whole shingle sets against each other; only links leave the task.
    """
    @F.pandas_udf("array<bigint>")
    def hashes(column: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, size).astype(np.int64) for text in column], dtype=object)

    placed = stored(crowded.select("bucket", "row").join(joined.withColumnRenamed("node", "row"), "row", "left")
                    .withColumn("component", F.coalesce("component", "row")), "near-placed")
    ends = [F.min("component").alias("low"), F.max("component").alias("high")]
    mixed = placed.groupBy("bucket").agg(*ends).where("low < high").select("bucket")
    # Stored first: its size decides whether the texts must be shuffled.
    rows = stored(placed.join(mixed, "bucket").select("row").distinct(), "near-mixed")
    held = stored(texts.join(rows, "row").select("row", hashes("text").alias("shingles")), "near-shingles")

    unit = ["bucket", "length", "block"]
    measured = placed.join(mixed, "bucket").join(held.select("row", F.size("shingles").alias("n")), "row").withColumn(
        "length", F.floor(F.log(F.greatest("n", F.lit(1))) / math.log(100.01 / similar)))
    blocks = measured.groupBy("bucket", "length").agg(F.ceil(F.sum(F.greatest("n", F.lit(BLOCK >> 10))) / BLOCK).alias("blocks"))
    members = stored(measured.join(blocks, ["bucket", "length"]).select(
        "bucket", "length", F.pmod(F.xxhash64("row"), "blocks").alias("block"), "row", "component"), "near-members")
    units = members.groupBy(*unit).agg(*ends).select("bucket", F.struct(*unit).alias("unit"), "low", "high")
    other = units.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("unit", "low", "high")))
    pairs = stored(units.join(other, "bucket").where(
        "unit <= other_unit and other_unit.length - unit.length <= 1 and least(low, other_low) < greatest(high, other_high)")
        .select(F.monotonically_increasing_id().alias("pair"), F.inline(F.array_distinct(F.array("unit", "other_unit")))), "near-blocks")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            pair = batch["pair"].to_numpy()
            cuts = [0, *(np.flatnonzero(pair[1:] != pair[:-1]) + 1)]
            for start, end in zip(cuts, cuts[1:]):
                yield links_within(batch[start:end], similar)
            kept = batch[cuts[-1]:]
        if kept is not None and len(kept):
            yield links_within(kept, similar)

    return (members.join(pairs, unit).join(held, "row").select("pair", "row", "component", "shingles")
            .repartition("pair").sortWithinPartitions("pair").mapInPandas(compare, "a bigint, b bigint").distinct())


def links_within(texts: pd.DataFrame, similar: int) -> pd.DataFrame:
    """The links (a, b) between texts of different components, from the overlaps of all their shingle sets."""
    sizes, row, component = texts["shingles"].str.len().to_numpy(), texts["row"].to_numpy(), texts["component"].to_numpy()
    _, column, times = np.unique(np.concatenate(list(texts["shingles"])), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(row)), sizes), times > 1
    # Only shingles that stand in two texts matter; they are numbered without gaps.
    common = shared[column]
    owner, column = owner[common], (np.cumsum(shared) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(row), len(row)), dtype=np.float32)
    total = int(shared.sum())
    for start in range(0, total, COLUMNS):
        some = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        holds = np.zeros((len(row), min(COLUMNS, total - start)), dtype=np.float32)
        holds[owner[some], column[some] - start] = 1
        overlap += holds @ holds.T
    alike = 100 * overlap >= similar * (sizes[:, None] + sizes - overlap)
    a, b = np.nonzero(alike & (component[:, None] != component) & (row[:, None] > row))
    return pd.DataFrame({"a": row[a], "b": row[b]})


def confirm(pairs: DataFrame, texts: DataFrame, size: int, similar: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        memory: dict[str, np.ndarray] = {}

        def known(text: str) -> np.ndarray:
            if text not in memory:
                if len(memory) > 64:
                    memory.clear()
                memory[text] = shingles(text, size)
            return memory[text]

        def judge(x: str, y: str) -> bool:
            a, b = known(x), known(y)
            if 100 * min(len(a), len(b)) < similar * max(len(a), len(b)):
                return False
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= similar * (len(a) + len(b) - both)

        return pd.Series([judge(x, y) for x, y in zip(left, right)], dtype=bool)

    side = lambda name: texts.select(F.col("row").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(alike("text_a", "text_b")).select("a", "b"))


def _components(documents: DataFrame, text: str, key: str, shingle: int, similar: int) -> DataFrame:
    """The sketches with ``first``: key and row of the component's first document."""
    found = stored(sketches(documents, shingle, text, key), "near-sketches")
    # Equal sets are one node, named by its first row.
    same = ["n_shingles", "set_a", "set_b"]
    entry = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    sets = stored(found.where("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("node"), F.min(entry).alias("first")),
                  "near-sets")
    nodes = found.select("row", "labels").join(sets.select(F.col("node").alias("row")), "row")
    crowded = crowds(nodes)
    to_hub = crowded.where("row != hub.row").select(
        F.greatest("row", "hub.row").alias("a"), F.least("row", "hub.row").alias("b"))
    candidates = stored(neighbours(nodes).union(to_hub).distinct(), "near-candidates")
    texts = found.select("row", F.col("document")[text].alias("text"))
    # One neighbour and the most typical hub of each text settle most links; of the others,
    # only those between different components can change anything.
    best = crowded.groupBy("row").agg(F.max("hub").alias("hub")).where("row != hub.row").select(
        F.greatest("row", "hub.row").alias("a"), F.least("row", "hub.row").alias("b"))
    tried = stored(candidates.groupBy("a").agg(F.min("b").alias("b")).union(best).distinct(), "near-tried")
    links = stored(confirm(tried, texts, shingle, similar), "near-links")
    joined = components(links)
    part = lambda name: joined.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    left = (candidates.join(tried, ["a", "b"], "left_anti").join(part("a"), "a", "left").join(part("b"), "b", "left")
            .where(~F.col("of_a").eqNullSafe(F.col("of_b")) | F.col("of_a").isNull()).select("a", "b"))
    links = stored(links.union(confirm(left, texts, shingle, similar)), "near-links")
    joined = components(links)
    rest = stored(apart(crowded, joined, texts, shingle, similar), "near-rest")
    if not rest.isEmpty():
        joined = components(links.union(rest))

    of = sets.join(joined, "node", "left").select(*same, "first", F.coalesce("component", "node").alias("component"))
    heads = of.groupBy("component").agg(F.min("first").alias("first"))
    named = of.drop("first").join(heads, "component").select(*same, "first")
    return found.drop("labels").join(named, same, "left").withColumn("first", F.coalesce("first", entry))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                    similar: int = SIMILAR) -> DataFrame:
    """One row per document: key, n_shingles, component (the smallest key reachable over links), kept.

    A document without words has no shingles and is linked with nothing. Repeated
    rows are linked like any equal texts, and each is returned. A NULL key comes
    after all others. ``kept`` marks the documents whose key names the component.
    """
    slim = documents.select(key, text)
    return _components(slim, text, key, shingle, similar).select(
        F.col("key").alias(key), "n_shingles", F.col("first.key").alias("component"),
        F.col("key").eqNullSafe(F.col("first.key")).alias("kept"))


def drop_near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                         similar: int = SIMILAR) -> DataFrame:
    """The documents with one of each component, the first by key."""
    return (_components(documents, text, key, shingle, similar)
            .where(F.col("row") == F.col("first.row")).select("document.*"))
