"""Pack tokenised documents into few sequences of a fixed length.

How many pieces there are of each length is all that a packing plan needs. The plan
works through the lengths from the longest: it looks up single lengths, pairs and
triples whose sum exactly fills the gap, and uses each combination as often as its
lengths are available. What finds no exact complement goes by best fit. The counts
and the plan are bounded by the sequence length, not by the corpus; pieces then look
up their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailflow.llm.columns import running_sum, stored

#: Tokens in a sequence, and the id that ends a document.
LENGTH, END = 2048, 0
#: Pieces ranked together in one range.
RANGE = 2048

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"

#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quick encoder can't look ahead over longer runs of blanks.
LONG_BLANKS = r"\s{1000}"
#: Byte-level vocabularies write these bytes as themselves, and the others, in order, as characters from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]


def quick_encoder(described: dict) -> tiktoken.Encoding | None:
    """An encoder of ordinary text with the same ids, several times as fast, if the tokenizer
    is a plain byte-level one whose ids follow the order of its merges."""
    model, split = described["model"], described["pre_tokenizer"] or {}
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
             and described["normalizer"] is None and all(model["vocab"][a + b] == 256 + i for i, (a, b) in enumerate(merges)))
    if not plain:
        return None
    hidden = [byte for byte in range(256) if byte not in SHOWN]
    byte = {chr(b): b for b in SHOWN} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items() if rank < 256 + len(merges)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Ids:
    """The token ids of texts, as bytes of 32-bit numbers.

    ``tokenizer_file`` describes a byte-level BPE tokenizer. Its special tokens are
    recognised within texts; none are added. Texts with special tokens or very long
    runs of blanks go through the tokenizer itself, the others through a quick encoder.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        self._quick = quick_encoder(described)
        self._unusual = re.compile("|".join([LONG_BLANKS, *(re.escape(token["content"]) for token in described["added_tokens"])]))

    def of(self, text: str) -> bytes:
        if self._quick is None or self._unusual.search(text):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self._quick.encode_to_numpy(text, disallowed_special=()).astype(np.uint32).tobytes()


def cut(ids: bytes, length: int) -> list[dict]:
    """Cut the ids into pieces of ``length``; the first takes what is left over."""
    count = len(ids) // 4
    ends = range((count - 1) % length + 1, count + 1, length)
    starts = [0, *ends][:-1]
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
            for i, (a, b) in enumerate(zip(starts, ends))]


def tokenised_pieces(documents: DataFrame, tokenizer_file: str, text: str = "text", length: int = LENGTH,
                     end: int = END) -> DataFrame:
    """One row per piece: ``document`` (the other columns) and piece, start, length, ids_crc32."""
    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids, last = Ids(tokenizer_file), array("I", [end]).tobytes()
        for batch in batches:
            yield pd.Series([cut(ids.of(body) + last, length) for body in batch], dtype=object)

    others = [c for c in documents.columns if c != text]
    return (documents.select(F.struct(*others).alias("document"),
                             F.explode(pieces(F.coalesce(F.col(text), F.lit("")))).alias("p"))
            .select("document", "p.*"))


def plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths, none longer than ``length`` in sum, and how often to use each."""
    left = np.zeros(length + 1, dtype=np.int64)
    for size, count in counts.items():
        left[size] = count
    used: list[tuple[tuple[int, ...], int]] = []

    def pair(total: int) -> tuple[int, ...] | None:
        """The most frequent pair of lengths with this sum."""
        low = np.arange(1, total // 2 + 1)
        both = np.minimum(left[low], left[total - low])
        if total % 2 == 0 and len(low):
            both[-1] = left[total // 2] // 2
        return (total - low[both.argmax()], low[both.argmax()]) if len(low) and both.max() > 0 else None

    def complement(gap: int) -> tuple[int, ...] | None:
        if gap == 0 or left[gap]:
            return (gap,) if gap else ()
        if found := pair(gap):
            return found
        for third in np.flatnonzero(left[:gap - 1])[::-1]:
            left[third] -= 1
            found = pair(gap - third)
            left[third] += 1
            if found:
                return (third, *found)
        return None

    rest: Counter[int] = Counter()
    for size in range(length, 0, -1):
        while left[size]:
            left[size] -= 1
            found = complement(length - size)
            left[size] += 1
            if found is None:
                rest[size] = int(left[size])
                left[size] = 0
                break
            group = Counter((size, *map(int, found)))
            times = min(int(left[s]) // n for s, n in group.items())
            for s, n in group.items():
                left[s] -= n * times
            used.append((tuple(group.elements()), times))

    open_bins: dict[int, list] = defaultdict(list)  # by what still fits
    for size in sorted(rest, reverse=True):
        count = rest[size]
        while count:
            gap = min((g for g, bins in open_bins.items() if g >= size and bins), default=None)
            if gap is None:
                each = min(length // size, count)
                open_bins[length - each * size].append(((size,) * each, count // each))
                count %= each
                continue
            inside, times = open_bins[gap].pop()
            put = min(times, count)
            if times > put:
                open_bins[gap].append((inside, times - put))
            open_bins[gap - size].append(((*inside, size), put))
            count -= put
    return used + [entry for bins in open_bins.values() for entry in bins]


def places(combinations: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset) for each member of each combination."""
    ranks: Counter[int] = Counter()
    rows, sequence = [], 0
    for sizes, times in combinations:
        offset = 0
        for size in sizes:
            rows.append((size, ranks[size], ranks[size] + times - 1, sequence, offset))
            ranks[size] += times
            offset += size
        sequence += times
    return rows


def pack(documents: DataFrame, tokenizer_file: str, text: str = "text", length: int = LENGTH,
         end: int = END) -> DataFrame:
    """One row per piece: ``document`` (all columns but the text), piece, start, length,
    ids_crc32, sequence_id and offset.

    A NULL or empty text is a piece with the end token alone. Repeated rows are
    packed as separate documents.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer_file, text, length, end)
                    .withColumn("row", F.monotonically_increasing_id()), "pack-pieces")
    lengths = pieces.groupBy("length").count()  # at most `length` rows, also on the driver
    table = places(plan({row["length"]: row["count"] for row in lengths.collect()}, length))
    spots = pieces.sparkSession.createDataFrame(
        table, "length bigint, first bigint, last bigint, sequence bigint, offset bigint")
    ranges = F.floor(F.pmod(F.xxhash64("row"), F.ceil(F.col("count") / RANGE)))
    ranked = running_sum(pieces.join(F.broadcast(lengths), "length").withColumn("range", ranges).drop("count"),
                         "length", F.lit(1), ["row"], "rank")
    at = (F.col("p.length") == F.col("s.length")) & F.col("rank").between(F.col("first"), F.col("last"))
    return (ranked.alias("p").join(F.broadcast(spots).alias("s"), at)
            .select("document", "piece", "start", "p.length", "ids_crc32",
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))
