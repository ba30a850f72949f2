"""The trie of conversations that branch off from one another.

A conversation may begin with the opening turns of another one. Its prefixes are known
by fingerprints that can be joined end to end: a run of turns has a length and a sum of
its turns' digests times powers of an odd number, so the fingerprint of an opening and
that of what follows give that of both, and no rebuilt text is ever put together. Equal
fingerprints name a node of the trie. That its members are really equal is verified
through what is stored with each turn: all members must also agree on the node before,
up to the root, and with it on the digest of each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored

#: The fingerprint of no turns: two numbers of 64 bits.
NOTHING = bytes(16)
#: Ids written together before they are hashed.
BLOCK = 1000


def spread_join(rows: DataFrame, table: DataFrame, key: str, size: str) -> DataFrame:
    """Join rows to a table with one row per key, where ``size`` says how many rows have it.

    Fewer than 10,000 keys can hold more than a ten-thousandth of all rows each. These are
    broadcast, so that no task gets all rows of a frequent key; the others are shuffled.
    """
    often = F.col(size) * 10_000 > rows.count()
    few = F.broadcast(table.where(often).drop(size))
    rest = rows.join(few.select(key), key, "left_anti").join(table.where(~often).drop(size), key)
    return rows.join(few, key).unionByName(rest)


class Fingerprints:
    """Arithmetic on fingerprints as arrays of two columns, modulo 2**64."""

    def __init__(self, seed: int):
        self._bases = [int(x) | 1 for x in np.random.default_rng(seed).integers(1 << 62, 1 << 63, 2)]

    def powers(self, exponents: np.ndarray) -> np.ndarray:
        """The two bases to any whole power."""
        left, result = np.abs(exponents), np.ones((len(exponents), 2), dtype=np.uint64)
        for lane, base in enumerate(self._bases):
            up, down, bits = base, pow(base, -1, 1 << 64), left.copy()
            while bits.any():
                step = np.where(exponents < 0, np.uint64(down), np.uint64(up))
                result[:, lane] *= np.where(bits & 1, step, np.uint64(1))
                up, down, bits = up * up % (1 << 64), down * down % (1 << 64), bits >> 1
        return result


def read(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<u8").reshape(-1, 2)


def write(lanes: np.ndarray) -> list[bytes]:
    data = lanes.astype("<u8").tobytes()
    return [data[at:at + 16] for at in range(0, len(data), 16)]


NUMBERED = "part int, conv_id bigint, at bigint, upto binary, before binary, chars bigint, n_chars bigint"


def numbered(turns: DataFrame, prints: Fingerprints) -> DataFrame:
    """(conv_id, at, upto, before, chars, n_chars): each turn's place from 1, the fingerprints of
    the conversation up to and before it, and the code points up to it and in it.

    Turns are dealt out by ranges of (conversation, turn), so a very long conversation is
    spread over many tasks; the ranges' fingerprints are joined afterwards.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 32))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("digest")]
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"),
        digest.alias("digest"), F.length(text).cast("long").alias("n_chars"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            if batch.empty:
                continue
            name, chars = batch["conv_id"].to_numpy(), batch["n_chars"].to_numpy()
            places = np.arange(len(name))
            start = np.maximum.accumulate(np.where(np.diff(name, prepend=name[0] - 1) != 0, places, 0))
            at, going_on = places - start + 1, (start == 0) & (last is not None and last[0] == name[0])
            if going_on.any():
                at[going_on] += last[1]
            terms = read(batch["digest"]) * prints.powers(at)
            sums, letters = np.cumsum(terms, axis=0, dtype=np.uint64), np.cumsum(chars)
            upto, total = sums - (sums - terms)[start], letters - (letters - chars)[start]
            if going_on.any():
                upto[going_on] += last[2]
                total[going_on] += last[3]
            last = name[-1], at[-1], upto[-1], total[-1]
            yield pd.DataFrame({"part": part, "conv_id": name, "at": at, "upto": write(upto), "before": write(upto - terms),
                                "chars": total, "n_chars": chars})

    found = stored(slim.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(scan, NUMBERED), "turn-ranges")

    def starts(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("part")
        before = (pieces["turns"].cumsum() - pieces["turns"]).to_numpy()
        terms = read(pieces["upto"]) * prints.powers(before)
        return pd.DataFrame({"part": pieces["part"], "conv_id": pieces["conv_id"], "turns_before": before,
                             "start": write(np.cumsum(terms, axis=0, dtype=np.uint64) - terms),
                             "chars_before": pieces["chars"].cumsum() - pieces["chars"]})

    # A range can share only its first and its last conversation with others.
    pieces = found.groupBy("conv_id", "part").agg(F.max("at").alias("turns"), F.max("chars").alias("chars"))
    split = F.broadcast(pieces.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select("conv_id"))
    pieces = (pieces.join(split, "conv_id").join(found.select("conv_id", "part", F.col("at").alias("turns"), "upto"),
                                                 ["conv_id", "part", "turns"]))
    later = F.broadcast(stored(pieces.groupBy("conv_id").applyInPandas(
        starts, "part int, conv_id bigint, turns_before bigint, start binary, chars_before bigint").where("turns_before > 0"),
        "turn-range-starts"))
    whole = found.join(later, ["conv_id", "part"], "left_anti").drop("part")
    put = follow(prints)
    rest = found.join(later, ["conv_id", "part"]).select(
        "conv_id", F.col("at") + F.col("turns_before"), put("start", "upto", F.lit(NOTHING), "turns_before"),
        put("start", "before", F.lit(NOTHING), "turns_before"), F.col("chars") + F.col("chars_before"), "n_chars")
    return whole.union(rest)


def follow(prints: Fingerprints):
    """(first, run, cut, shift) -> the fingerprint of ``first``, followed by ``run`` without its
    opening ``cut``, whose turns move by ``shift`` places."""
    @F.pandas_udf("binary")
    def joined(first: pd.Series, run: pd.Series, cut: pd.Series, shift: pd.Series) -> pd.Series:
        moved = (read(run) - read(cut)) * prints.powers(shift.to_numpy(dtype=np.int64))
        return pd.Series(write(read(first) + moved), dtype=object)

    return joined


def rebuilt(own: DataFrame, base: Column, head: Column, longest: int, prints: Fingerprints) -> DataFrame:
    """(conv_id, length, depth, node, before, chars, n_chars): every prefix of every rebuilt
    conversation, the empty one included."""
    turn = F.struct(F.col("at").alias("depth"), F.col("upto").alias("node"), "before", "chars", "n_chars")
    firsts = stored(own.groupBy("conv_id").agg(
        F.count("*").alias("turns"), F.array_sort(F.collect_list(F.when(F.col("at") <= longest, turn))).alias("opening")), "openings")
    last = lambda turns, field, otherwise: F.coalesce(F.try_element_at(turns, F.lit(-1))[field], F.lit(otherwise))
    head_of = lambda turns: F.slice(F.coalesce(turns, F.array().cast(firsts.schema["opening"].dataType)), F.lit(1), F.col("cut"))
    named = firsts.select("*", base.alias("base"), head.cast("int").alias("cut"))
    bases = firsts.select(F.col("conv_id").alias("base"), F.col("opening").alias("given"))
    conversations = stored(named.join(bases, "base", "left").withColumns({"given": head_of(F.col("given")), "opening": head_of(F.col("opening"))}).select(
        "conv_id", "given", (F.size("given") + F.greatest(F.col("turns") - F.col("cut"), F.lit(0))).alias("length"), "turns",
        (F.size("given") - F.col("cut")).alias("shift"),
        last(F.col("given"), "node", NOTHING).alias("first"), last(F.col("given"), "chars", 0).alias("first_chars"),
        last(F.col("opening"), "node", NOTHING).alias("own"), last(F.col("opening"), "chars", 0).alias("own_chars")), "conversations")
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(NOTHING).alias("node"), F.lit(None).cast("binary").alias("before"),
                    F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("n_chars"))
    opening = conversations.select("conv_id", "length", F.inline(F.concat(F.array(root), "given")))
    put = follow(prints)
    after = spread_join(own.where(F.col("at") > head), conversations.drop("given"), "conv_id", "turns").select(
        "conv_id", "length", F.col("at") + F.col("shift"), put("first", "upto", "own", "shift"), put("first", "before", "own", "shift"),
        F.col("chars") - F.col("own_chars") + F.col("first_chars"), "n_chars")
    return opening.union(after)


def digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the SHA-256 of each node's conv_ids, ascending and comma-joined.

    Ids are written out in parallel; only the hashing itself reads a node's ids in one go.
    """
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, ids = batch["node"].to_numpy(), batch["conv_id"].to_numpy()
            new = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if len(ids) else []
            blocks = [(nodes[at], ids[at], ",".join(map(str, ids[at:min(at + BLOCK, end)])))
                      for start, end in zip(new, [*new[1:], len(ids)]) for at in range(start, end, BLOCK)]
            yield pd.DataFrame(blocks, columns=["node", "first", "ids"])

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for batch in batches:
            done = []
            for name, ids in zip(batch["node"], batch["ids"]):
                if name != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    blocks = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInPandas(texts, "node binary, first bigint, ids string"))
    return blocks.repartition("node").sortWithinPartitions("node", "first").mapInPandas(hashed, "node binary, ends_sha256 string")


def _verified(turns: DataFrame, base: Column, head: Column, longest: int) -> tuple[DataFrame, DataFrame]:
    """The rebuilt prefixes and the nodes they name, with fingerprints that mix up nothing."""
    for seed in count():
        prints = Fingerprints(seed)
        own = stored(numbered(turns, prints), "turns")
        steps = stored(rebuilt(own, base, head, longest, prints), "prefixes")
        nodes = stored(steps.groupBy("node", "before", "depth").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.max("n_chars").alias("n_chars")), "nodes")
        if nodes.groupBy("node").count().where("count > 1").isEmpty():
            return steps, nodes


def prefix_trie(turns: DataFrame, base: Column, head: Column, longest: int) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations.

    ``turns`` has conv_id, turn, role and text. A conversation is rebuilt from the first
    ``head`` turns of conversation ``base`` (fewer if it has fewer, none if there is no such
    conversation) and its own turns after the first ``head``. Both are expressions of conv_id;
    ``head`` is at most ``longest``. Turns are ordered by turn, NULL first, then role and text; a
    NULL role or text is empty. Repeated rows are turns of their own. Turns without a conv_id
    belong to no conversation and are left out; without any conversation there is no node.

    A node is a distinct sequence of first turns. Its row has conv_id, its smallest member; depth;
    parent_conv_id; n_convs, its members; n_children; n_leaves, the childless nodes in its
    subtree; saved_tokens, the code points that its subtree holds in more than one member;
    and ends_sha256, a digest of the members that end there.
    """
    steps, nodes = _verified(turns, base, head, longest)
    children = nodes.where("before is not null").groupBy(F.col("before").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), "nodes")
    parents = nodes.select(F.col("node").alias("before"), F.col("first").alias("parent_conv_id"), "n_children")
    below_root = spread_join(nodes.where("before is not null"),
                             parents.withColumnRenamed("n_children", "rows"), "before", "rows")
    top = nodes.where("before is null").withColumn("parent_conv_id", F.lit(None).cast("long"))

    # A node's smallest member stands for it. From some depth on a conversation stands for all its
    # nodes: what it says before is saved, and if its last node is childless, it is that leaf.
    seen = spread_join(steps, nodes.select("node", "first", "n_convs", F.col("n_children").alias("after")), "node", "n_convs")
    own = F.col("first") == F.col("conv_id")
    of_conversation = stored(seen.groupBy("conv_id").agg(
        F.max(F.when(~own, F.col("chars")).otherwise(0)).alias("shared"), F.count("*").alias("rows"),
        F.count_if(own & (F.col("depth") == F.col("length")) & (F.col("after") == 0)).alias("leaf")), "shared-openings")
    subtree = spread_join(steps, of_conversation, "conv_id", "rows").groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("chars") + F.col("n_chars"), F.lit(0))).alias("saved_tokens"))
    ended = digests(steps.where("depth = length").select("node", "conv_id"))
    return (below_root.unionByName(top).join(subtree, "node").join(ended, "node", "left")
            .select(F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
