"""A quality classifier: a factorisation machine over hashed words, text structure and metadata.

Every feature has a weight and a short vector; two features that meet in a text add the
product of their vectors. The sum over all pairs is half of (the squared sum of the
vectors less the sum of their squares), so a text is scored in time linear in its
features. Measures of structure are cut into steps, each a feature of its own, so that
a threshold of one can depend on the step of another.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored

#: Buckets for words, and steps of each measure.
BUCKETS, STEPS = 1 << 15, 24
#: How much all words of a text count, where its structure counts 1.
WORDS = 0.4
#: Bytes of a text that are split into words at a time.
BLOCK = 1 << 20
#: Labelled texts that the machine is fitted on, at most.
SAMPLE = 10_000

WHITE = re.compile(rb"\s")
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
STOPS, MARKS, SYMBOLS = b".,;:!?", b"'\"()-", b"#$%&*|<>+=@/\\^_`{}[]~"


class Machine(NamedTuple):
    """The fitted weights: ``bias``, one weight and one vector per feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, at: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores before the logistic function, and the summed vectors. Text i has the
        features from ``starts[i]`` to the next start, one at least."""
        pulled = self.vectors[at] * values[:, None]
        sums = np.add.reduceat(pulled, starts)
        pairs = (sums ** 2 - np.add.reduceat(pulled ** 2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[at] * values, starts) + pairs, sums


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a block at a time; blocks end at white space."""
    start = 0
    while start < len(data):
        space = WHITE.search(data, start + BLOCK)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def features(text: str | None, metadata: Sequence[float | None] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a text's features, and their values. A missing text counts as empty."""
    data = (text or "").encode()
    found: Counter[bytes] = Counter()
    for words in _words(data.lower()):
        found.update(words)
    total, size = found.total(), max(1, len(data))
    lines = [line.strip() for line in data.split(b"\n")]
    share = lambda letters: (len(data) - len(data.translate(None, letters))) / size
    shares = [share(UPPER), share(DIGITS), share(STOPS), share(MARKS), share(SYMBOLS), len(found) / max(1, total),
              1 - len(set(lines)) / len(lines), max(found.values(), default=0) / max(1, total)]
    sizes = [total, len(data) / max(1, total), total / len(lines), *metadata]
    # Shares are told apart most finely near 0, sizes by their logarithm; a missing one has its own step.
    steps = [min(STEPS - 1, int((STEPS - 1) * math.sqrt(x))) for x in shares]
    steps += [STEPS if x is None or x != x else min(STEPS - 1, int(2 * math.log2(1 + max(0, x)))) for x in sizes]
    structure = BUCKETS + np.arange(len(steps)) * (STEPS + 1) + steps
    buckets = np.unique([zlib.crc32(word) % BUCKETS for word in found]).astype(np.int64)
    at = np.concatenate([buckets, structure])
    values = np.full(len(at), WORDS / math.sqrt(max(1, len(buckets))), dtype=np.float32)
    values[len(buckets):] = 1 / math.sqrt(len(steps))
    return at, values


def fit(texts: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 8, steps: int = 800,
        batch: int = 64, rate: float = 0.1, shrink: float = 1e-5) -> Machine:
    """Fit by gradient steps whose length adapts to each weight. Without texts every score is one half."""
    random = np.random.default_rng(7)
    count = max((int(at.max()) + 1 for at, _ in texts), default=1)
    weights, vectors = np.zeros(count, dtype=np.float32), random.normal(0, 0.05, (count, width)).astype(np.float32)
    seen_weights, seen_vectors = np.full(count, 1e-6, dtype=np.float32), np.full((count, width), 1e-6, dtype=np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(float(np.log(share / (1 - share))), weights, vectors)
    batches = -(-len(texts) // batch)
    for _ in range(-(-steps // batches) if batches else 0):
        for some in np.array_split(random.permutation(len(texts)), batches):
            sizes = np.array([len(texts[i][0]) for i in some])
            at, values = (np.concatenate([texts[i][part] for i in some]) for part in (0, 1))
            margins, sums = machine.margins(at, values, np.cumsum(sizes) - sizes)
            pull = np.repeat((1 / (1 + np.exp(-margins)) - labels[some]) / len(some), sizes) * values
            places, back = np.unique(at, return_inverse=True)
            slope = np.bincount(back, pull) + shrink * weights[places]
            turn = pull[:, None] * (np.repeat(sums, sizes, axis=0) - vectors[at] * values[:, None])
            turn = np.stack([np.bincount(back, lane) for lane in turn.T], axis=1) + shrink * vectors[places]
            for held, seen, step in ((weights, seen_weights, slope), (vectors, seen_vectors, turn)):
                seen[places] += step ** 2
                held[places] -= rate * step / np.sqrt(seen[places])
    return machine


def learn(documents: DataFrame, labels: DataFrame, key: str, text: str = "text", metadata: Sequence[str] = (), sample: int = SAMPLE) -> Machine:
    """Fit on the documents that ``labels`` (key, label) marks 0 or 1: on all, or on ``sample`` of them,
    chosen by a hash of their key. Only the sample's keys are sent to the documents, and only its
    features reach the driver."""
    order = F.xxhash64(key)
    chosen = F.broadcast(labels.select(key, "label", order.alias("order")).where("label in (0, 1)").orderBy("order", "label").limit(sample))
    found = documents.join(chosen, key).select("order", "label", F.col(text).alias("text"),
                                               F.array(*(F.col(name).cast("double") for name in metadata)).alias("metadata"))

    @F.pandas_udf("struct<at:array<int>,values:array<float>>")
    def encoded(texts: pd.Series, metadata: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([features(*row) for row in zip(texts, metadata)], columns=["at", "values"])

    rows = stored(found.select("order", "label", encoded("text", "metadata").alias("features")),
                  "labelled-features").orderBy("order", "label").limit(sample).toPandas()
    texts = [(np.asarray(row["at"]), np.asarray(row["values"], dtype=np.float32)) for row in rows["features"]]
    return fit(texts, rows["label"].to_numpy(dtype=np.float32))


def score(documents: DataFrame, machine: Machine, text: str = "text", metadata: Sequence[str] = ()) -> Column:
    """How likely the label is 1, from 0 to 1; missing and empty texts have a score too."""
    held = documents.sparkSession.sparkContext.broadcast(tuple(machine))

    @F.pandas_udf("double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        fitted = Machine(*held.value)
        for texts, extra in batches:
            margins = []
            for row in zip(texts, extra):
                at, values = features(*row)
                known = at < len(fitted.weights)
                # The unseen end of the feature range has no weights.
                at, values = at[known], values[known]
                margins.append(fitted.margins(at, values, np.array([0]))[0][0] if len(at) else fitted.bias)
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, dtype=float), -40, 40))))

    return scored(F.col(text), F.array(*(F.col(name).cast("double") for name in metadata)))
