"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation, learnt so that the signs of the rotated components lose little, turns
each vector into balanced binary codes. Short stretches of the codes index Hamming
tables; two vectors become candidates when one stretch is equal and the whole code is near. The original vectors then decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored
from retailflow.llm.components import components

#: The rotations are learnt on at most so many vectors, chosen by a hash; all are indexed.
SAMPLE = 20_000
#: Expected share of links right at the threshold that no table finds, for any number of vectors.
MISSED = 0.001
ITERATIONS = 30


def learn_rotations(sample: np.ndarray, codes: int) -> np.ndarray:
    """One projection per code, as (codes, dimensions, bits): principal axes, then the learnt rotation."""
    axes = np.linalg.svd(sample, full_matrices=False)[2][:64].T if len(sample) else np.eye(sample.shape[1])[:, :64]
    reduced, found = sample @ axes, []
    for seed in range(codes):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(ITERATIONS):
            u, _, v = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = v.T @ u.T
        found.append(axes @ rotation)
    return np.stack(found)


def near_duplicates(vectors: DataFrame, similar: float, vector: str = "embedding", label: str = "label",
                    key: str = "vec_id") -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    Vectors are compared within a label. One that is NULL, zero, or holds a NULL or
    a value that isn't finite links with nothing, as does a NULL label. Repeated rows are links
    of each other. Vectors of different lengths never link.
    """
    # Single precision stays as stored, at half the size; the cosine is computed in double precision.
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    values = F.transform(F.col(vector), lambda x: x.cast("float" if single else "double"))
    sound = (F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    rows = stored(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                                 F.col(label).alias("label"), values.alias("vector"))
                  .withColumn("sound", F.coalesce(sound, F.lit(False))), "vectors")
    # Equal vectors are one node with a weight.
    nodes = stored(rows.where("sound").groupBy("label", "vector")
                   .agg(F.min("row").alias("node"), F.min("key").alias("least"), F.count("*").alias("copies"))
                   .withColumn("size", F.size("vector")), "vector-nodes")

    links = None
    for dimensions, count in nodes.groupBy("size").count().collect():  # embeddings have one length, or a few
        found = _links(nodes.where(F.col("size") == dimensions), dimensions, count, similar)
        links = found if links is None else links.union(found)
    if links is None:
        links = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    links = stored(links, "vector-links")

    both = links.union(links.select(F.col("b"), F.col("a")))
    weight = nodes.select(F.col("node").alias("b"), "copies")
    others = both.join(weight, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    of = (nodes.join(others, "node", "left").join(components(links), "node", "left")
          .withColumn("component", F.coalesce("component", "node")))
    named = of.groupBy("component").agg(F.min("least").alias("component_id"))
    summary = of.join(named, "component").select("label", "vector", "component_id", (
        F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    joined = (rows.where("sound").join(summary, ["label", "vector"]).select("key", "n_links", "component_id")
              .union(rows.where("not sound").select("key", F.lit(0), "key")))
    return joined.select(F.col("key").alias(key), "n_links", "component_id",
                         F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def _links(nodes: DataFrame, dimensions: int, count: int, similar: float) -> DataFrame:
    """Pairs (a, b) of nodes, a > b, of one label whose cosine is high enough."""
    sample = nodes.orderBy(F.xxhash64("vector"), "node").limit(SAMPLE).select("vector").toPandas()["vector"]
    sample = np.stack(sample.to_numpy()).astype(np.float64)
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    bits = min(64, *sample.shape)
    # Longer keys for more vectors, so that a table's buckets stay as small.
    width = min(bits, max(6, math.ceil(math.log2(count + 1)) - 4), 24)
    stretches = bits // width
    # Codes may differ by the expected number of bits and four deviations.
    turn = math.acos(min(1.0, similar)) / math.pi
    radius = math.ceil(bits * turn + 4 * math.sqrt(bits * turn * (1 - turn)))
    # Longer keys agree less often, so they need more tables, and these more codes.
    agree = (1 - turn) ** width
    tables = math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1
    codes = math.ceil(tables / stretches)
    projections = learn_rotations(sample, codes)

    @F.pandas_udf("array<bigint>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = np.uint64(1) << np.arange(bits, dtype=np.uint64)
        for batch in batches:
            matrix = np.stack(batch.to_numpy()).astype(np.float64)
            signs = np.einsum("nd,cdb->ncb", matrix / np.abs(matrix).max(axis=1, keepdims=True), projections) >= 0
            yield pd.Series(list((signs * places).sum(axis=2, dtype=np.uint64).astype(np.int64)))

    coded = stored(nodes.select("node", "label", encode("vector").alias("codes")), "vector-codes")

    def stretch(code: Column, nth: int) -> Column:
        return F.shiftrightunsigned(code, nth * width).bitwiseAND(F.lit((1 << width) - 1))

    index = (coded.select("node", "label", F.posexplode("codes").alias("nth", "code"))
             .select("node", "label", "nth", "code",
                     F.posexplode(F.array(*(stretch(F.col("code"), i) for i in range(stretches)))).alias("part", "value"))
             .select(F.xxhash64("label", "nth", "part", "value").alias("bucket"), "part", "node", "code"))
    apart = F.col("x.code").bitwiseXOR(F.col("y.code"))
    # A pair counts in the first of a code's tables that holds it, so near copies don't come back from every table.
    first = F.coalesce(*(F.when(stretch(apart, i) == 0, F.lit(i)) for i in range(stretches)))
    pairs = (index.alias("x").join(index.alias("y"), "bucket")
             .where((F.col("x.node") > F.col("y.node")) & (first == F.col("x.part")) & (F.bit_count(apart) <= radius))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())

    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series(dtype="float64")
        a, b = (np.stack(side.to_numpy()).astype(np.float64) for side in (x, y))
        a, b = (m / np.abs(m).max(axis=1, keepdims=True) for m in (a, b))
        return pd.Series((a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)))

    side = lambda name: nodes.select(F.col("node").alias(name), F.struct("label", "vector").alias(f"of_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").where("of_a.label = of_b.label")
            .where(cosine("of_a.vector", "of_b.vector") >= similar).select("a", "b"))
