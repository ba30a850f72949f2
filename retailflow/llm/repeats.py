"""Remove passages that already occurred, by prefix-free parsing of the corpus.

A rolling hash cuts texts into phrases: each string of 100 bytes belongs to the
trigger with the least hash inside it, and the strings in a row with one trigger make
a phrase. Equal strings have equal triggers wherever they stand, so copied text is
parsed into equal phrases, and sorting the parse by trigger and phrase finds whole
copies at once. Only where one trigger has several different phrases does the
dictionary need its suffixes: their first 100 bytes are compared in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.columns import stored
from retailflow.llm.rolling import Stretches, mix

#: Bytes in a repeated string, and in a trigger.
LENGTH, TRIGGER = 100, 24

#: Phrases of one trigger that a task compares; those of more frequent triggers are dealt out string by string.
PHRASES = 20_000

PARSE = "trigger bigint, phrase bigint, key bigint, row bigint, start bigint, strings bigint, seen boolean"
SPAN = "row bigint, start bigint, strings bigint"
STRING = "string bigint, key bigint, row bigint, start bigint, seen boolean"


def parse(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Trigger, hash, start and number of strings of each phrase."""
    if len(data) < length:
        return (np.empty(0, dtype=np.int64),) * 4
    size = min(TRIGGER, length)
    hashes = Stretches(data)
    every = least = hashes.every(size)
    reach, wanted = 1, length - size + 1
    while reach < wanted:  # least hash among the next `reach` ones
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    # A phrase also ends where its trigger is left behind for an equal one, as in "la la la".
    left_behind = every[:len(least) - 1] == least[:-1]
    starts = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | left_behind)))
    ends = np.append(starts[1:], len(least))
    return least[starts].view(np.int64), hashes(starts, ends + length - 1).view(np.int64), starts, ends - starts


def _phrases(length: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The parse of the texts. A phrase that the batch has before is marked as seen and
    filed under a name of its own, so that no phrase is frequent when it is sorted."""
    for batch in batches:
        parts = [parse(np.frombuffer(body, dtype=np.uint8), length) for body in batch["bytes"]]
        counts = [len(part[0]) for part in parts]
        trigger, phrase, start, strings = map(np.concatenate, zip(*parts))
        key, row = (np.repeat(batch[name].to_numpy(), counts) for name in ("key", "row"))
        found = pd.DataFrame({"trigger": trigger, "phrase": phrase, "key": key, "row": row, "start": start,
                              "strings": strings}).sort_values(["key", "row", "start"])
        found["seen"] = found.duplicated(["trigger", "phrase"])
        found["trigger"] = np.where(found["seen"], _own_names(found), found["trigger"])
        yield found


def _own_names(found: pd.DataFrame) -> np.ndarray:
    """A name for each place in the corpus."""
    row, start = (found[name].to_numpy().astype(np.uint64) for name in ("row", "start"))
    return mix(row * np.uint64(31) ^ (start << np.uint64(36))).view(np.int64)


def _runs(row: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Join strings that start one after another."""
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return pd.DataFrame({"row": row[first], "start": start[first], "strings": np.diff(np.append(first, len(row)))})


def _every_string(batch: pd.DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """Each string of the phrases: its phrase's place in the batch, its start in the text, its hash."""
    found = [Stretches(np.frombuffer(body, dtype=np.uint8)).every(length) for body in batch["bytes"]]
    counts = np.array(list(map(len, found)))
    at = np.repeat(np.arange(len(batch)), counts)
    return at, batch["start"].to_numpy()[at] + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts), np.concatenate(found)


def _suffixes(length: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings of different phrases that an earlier phrase of the same trigger holds.

    Phrases come sorted by trigger and place in the corpus; what the last
    trigger has shown so far is kept for the next batch.
    """
    last, shown = None, np.empty(0, dtype=np.uint64)
    for batch in batches:
        at, start, strings = _every_string(batch, length)
        trigger = batch["trigger"].to_numpy()[at]
        repeated = pd.DataFrame({"trigger": trigger, "string": strings}).duplicated().to_numpy()
        if trigger[0] == last:
            repeated |= (trigger == last) & np.isin(strings, shown)
        ending = strings[trigger == trigger[-1]]
        shown = np.union1d(shown, ending) if trigger[-1] == last else np.unique(ending)
        last = trigger[-1]
        yield _runs(batch["row"].to_numpy()[at][repeated], start[repeated])


def _strings(length: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings of phrases, without their bytes. As with phrases, one that the batch has before
    is marked as seen and gets a name of its own, so that no string is frequent when it is sorted."""
    for batch in batches:
        at, start, strings = _every_string(batch, length)
        key, row = (batch[name].to_numpy()[at] for name in ("key", "row"))
        found = pd.DataFrame({"string": strings.view(np.int64), "key": key, "row": row, "start": start}).sort_values(["key", "row", "start"])
        found["seen"] = found.duplicated("string")
        found["string"] = np.where(found["seen"], _own_names(found), found["string"])
        yield found


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """One row per document: ``document`` (all its columns), n_bytes, n_removed, n_spans, kept (binary).

    Every byte is removed that lies in a string of ``length`` bytes which also starts
    earlier: in a document with a smaller key, or before in the same one. Documents
    with equal keys stand in the order of their rows, those without a key at the end.
    A NULL text is empty. Texts shorter than ``length`` are kept whole. The rows are
    read more than once, so ``documents`` must come from stored files.
    """
    rows = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"),
                            F.coalesce(F.col(key).cast("bigint"), F.lit((1 << 63) - 1)).alias("key"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("bytes"))

    triggers = Window.partitionBy("trigger")
    before = F.lag("phrase").over(triggers.orderBy("phrase", "key", "row", "start"))
    parsed = (rows.select("row", "key", "bytes").mapInPandas(partial(_phrases, length), PARSE)
              .withColumn("copy", F.col("seen") | F.coalesce(before == F.col("phrase"), F.lit(False)))
              .withColumn("differ", F.min("phrase").over(triggers) != F.max("phrase").over(triggers))
              .withColumn("crowded", F.count("*").over(triggers) > PHRASES))
    found = stored(parsed.where("copy or differ").drop("phrase", "seen", "differ"), "phrases")

    def dictionary(phrases: DataFrame) -> DataFrame:
        """The text of phrases whose trigger has others."""
        wanted = phrases.groupBy("row").agg(F.collect_list(F.struct("trigger", "start", "strings")).alias("p"))
        return (rows.select("row", "key", "bytes").join(wanted, "row")
                .select("row", "key", "bytes", F.explode("p").alias("p")).select("row", "key", "p.*", F.substring(
                    "bytes", F.col("p.start") + 1, F.col("p.strings") + length - 1).alias("bytes")))

    place = ["key", "row", "start"]
    spans = (found.where("copy").select("row", "start", "strings")
             .union(dictionary(found.where("not copy and not crowded")).repartition("trigger")
                    .sortWithinPartitions("trigger", *place).mapInPandas(partial(_suffixes, length), SPAN)))
    crowded = found.where("not copy and crowded")
    if not crowded.isEmpty():
        earlier = F.lag("row").over(Window.partitionBy("string").orderBy(*place))
        again = dictionary(crowded).mapInPandas(partial(_strings, length), STRING).withColumn("again", F.col("seen") | earlier.isNotNull())
        spans = spans.union(again.where("again").select("row", "start", F.lit(1).cast("bigint")))
    spans = spans.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("strings"))

    @F.pandas_udf("n_removed bigint, n_spans bigint, kept binary")
    def cut(bodies: pd.Series, starts: pd.Series, strings: pd.Series) -> pd.DataFrame:
        cuts = []
        for body, first, count in zip(bodies, starts, strings):
            if first is None:
                cuts.append((0, 0, body))
                continue
            change = np.zeros(len(body) + 1, dtype=np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + count + (length - 1), -1)
            gone = np.cumsum(change[:-1]) > 0
            cuts.append((gone.sum(), np.count_nonzero(np.diff(gone, prepend=False) & gone),
                         np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()))
        return pd.DataFrame(cuts, columns=["n_removed", "n_spans", "kept"])

    return (rows.join(spans, "row", "left")
            .select("document", F.octet_length("bytes").cast("bigint").alias("n_bytes"),
                    cut("bytes", "starts", "strings").alias("cut"))
            .select("document", "n_bytes", "cut.*"))
