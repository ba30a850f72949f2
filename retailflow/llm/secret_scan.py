"""Secret scan: trigrams pick the texts that each regular expression reads.

From each expression follow the trigrams that any match must hold, as a Boolean
query: every group of alternatives needs one of them, with all its trigrams. Each
text is tested for the trigrams, and only texts that pass the query are searched. Expressions without a mandatory trigram, such as
a run of hex digits, search every text.

All steps are built-in column expressions within one scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import ascii_lower, let


@dataclass(frozen=True)
class Secret:
    """``pattern`` finds candidates; group 1, if ``least`` is set, needs so many characters."""

    kind: str
    pattern: str
    least: int = 0


BASE = (
    Secret("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    Secret("access", r"AKIA[A-Z0-9]{16,}"),
    Secret("hex", r"[0-9a-f]{24,}"),
)
KINDS = BASE + (
    Secret("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Secret("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Secret("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    # The whole key: up to its last line, or to the end of the text without one.
    Secret("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?s:.*?)(?:-----END [A-Z ]{0,20}PRIVATE KEY-----|(?![\s\S]))"),
)

#: Alternatives that a mandatory part may have before it is closed.
ALTERNATIVES = 12


def mandatory_trigrams(pattern: str) -> list[list[set[str]]]:
    """A match holds, for each part, all trigrams of one of the part's alternatives.

    Lower-cased; an empty list if no trigram is mandatory.
    """
    parts: list[set[str]] = []

    def strings(node: tuple) -> set[str] | None:
        """All texts that the node matches, or None if they are too many."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(c).lower() for _, c in value}
        if kind is op.MAX_REPEAT and value[1] == 1:
            inner = sequence(value[2])
            return None if inner is None else inner | {""} if value[0] == 0 else inner
        if kind is op.SUBPATTERN:
            return sequence(value[3])
        if kind is op.BRANCH:
            inner = [sequence(branch) for branch in value[1]]
            return None if None in inner else set().union(*inner)
        return None

    def sequence(nodes) -> set[str] | None:
        found = {""}
        for node in nodes:
            next_part = strings(node)
            if next_part is None or len(found) * len(next_part) > ALTERNATIVES:
                return None
            found = {a + b for a, b in product(found, next_part)}
        return found

    current = {""}
    for node in _parser.parse(pattern):
        found = strings(node)
        if found is not None and len(current) * len(found) <= ALTERNATIVES:
            current = {a + b for a, b in product(current, found)}
        else:
            parts.append(current)
            current = found or {""}
    parts.append(current)
    shortest = [{s for s in part if not any(o != s and o in s for o in part)} for part in parts]
    return [[{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(part)]
            for part in shortest if min(map(len, part)) >= 3]


def _running_ends(lengths: Column) -> Column:
    """Running sum of an array, built in parts so that long arrays aren't copied for every entry."""
    entry = lambda at, ends: F.struct(at.alias("at"), ends.alias("ends"))
    none = F.array().cast("array<long>")

    def step(state: Column, length: Column) -> Column:
        at = state["at"] + length
        return entry(at, F.concat(state["ends"], F.array(at)))

    def part(state: Column, first: Column) -> Column:
        inner = F.aggregate(F.slice(lengths, first, F.lit(256)), entry(state["at"], none), step)
        return let(inner, lambda done: entry(done["at"], F.concat(state["ends"], F.array(done["ends"]))))

    start = entry(F.lit(0).cast("long"), F.array().cast("array<array<long>>"))
    summed = F.aggregate(F.sequence(F.lit(1), F.size(lengths), F.lit(256)), start, part)
    return F.when(F.size(lengths) > 0, F.flatten(summed["ends"])).otherwise(none)


def _hits(text: Column, secret: Secret, group: int) -> Column:
    # \G ties each match to the end of the one before, so group 1 is the text between.
    return F.regexp_extract_all(text, F.lit(r"(?s)\G(.*?)(" + secret.pattern + ")"), F.lit(group))


def find_spans(text: Column, secret: Secret) -> Column:
    """Leftmost matches that don't overlap: an array of (start, end), in code points, end exclusive."""
    long = lambda parts: F.transform(parts, lambda part: F.length(part).cast("long"))
    spans = F.zip_with(_running_ends(long(_hits(text, secret, 0))), long(_hits(text, secret, 2)),
                       lambda end, length: F.struct((end - length).alias("start"), end.alias("end")))
    if secret.least:
        spans = F.filter(F.arrays_zip(spans.alias("span"), long(_hits(text, secret, 3)).alias("value")),
                         lambda hit: hit["value"] >= secret.least)
        spans = F.transform(spans, lambda hit: hit["span"])
    return spans


def scan(documents: DataFrame, secrets: Sequence[Secret] = KINDS, text: str = "text") -> DataFrame:
    """One row per document: ``document`` (all its columns) and ``found``, with an array of spans per kind.

    NULL and empty texts have none. Repeated rows are each scanned.
    """
    queries = {secret.kind: mandatory_trigrams(secret.pattern) for secret in secrets}
    trigrams = sorted(set().union(*(word for parts in queries.values() for part in parts for word in part)))
    body = F.coalesce(F.col(text), F.lit(""))
    lowered = documents.select(F.struct("*").alias("document"), body.alias("body"), ascii_lower(body).alias("lower"))
    index = lowered.select("document", "body", *(
        F.contains("lower", F.lit(trigram)).alias(f"has_{i}") for i, trigram in enumerate(trigrams)))

    def candidate(kind: str) -> Column:
        every = lambda conditions: reduce(lambda a, b: a & b, conditions, F.lit(True))
        has = lambda word: every(F.col(f"has_{trigrams.index(t)}") for t in sorted(word))
        return every(reduce(lambda a, b: a | b, map(has, part)) for part in queries[kind])

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return index.select("document", "body", F.struct(*(
        F.when(candidate(s.kind) & F.col("body").rlike(s.pattern), find_spans(F.col("body"), s)).otherwise(none)
        .alias(s.kind) for s in secrets)).alias("found"))


def listed(kinds: Sequence[str]) -> Column:
    """Spans of the kinds as ``kind:start:end``, by start, then in the kinds' order."""
    def of(kind: str, rank: int) -> Column:
        return F.transform(F.col("found")[kind], lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")))

    every = F.concat(*(of(kind, rank) for rank, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.sort_array(every), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(documents: DataFrame, secrets: Sequence[Secret] = KINDS, text: str = "text") -> DataFrame:
    """The documents with each secret replaced by ``<removed kind>``; other texts stay as they are."""
    def masked(body: Column, secret: Secret) -> Column:
        spans = find_spans(body, secret)
        start = lambda all_spans, i: F.coalesce(F.get(all_spans, i - 1)["end"], F.lit(0))
        parts = lambda found: F.transform(found, lambda span, i: F.concat(
            F.substring(body, (start(found, i) + 1).cast("int"), (span["start"] - start(found, i)).cast("int")),
            F.lit(f"<removed {secret.kind}>")))
        rest = lambda found: F.substring(body, (F.element_at(found, -1)["end"] + 1).cast("int"), F.length(body))
        return let(spans, lambda found: F.when(F.size(found) == 0, body)
                   .otherwise(F.concat(F.array_join(parts(found), ""), rest(found))))

    scanned = scan(documents, secrets, text)
    for secret in secrets:
        scanned = scanned.withColumn("body", F.when(F.size(F.col("found")[secret.kind]) > 0,
                                                    masked(F.col("body"), secret)).otherwise(F.col("body")))
    kept = F.when(F.col("document")[text].isNotNull(), F.col("body"))
    return scanned.select(F.col("document").withField(text, kept).alias("document")).select("document.*")
