"""URL filter: host and path rules first, then a weighted vocabulary.

A rule decides for its host, all subdomains and every path that starts with the
rule's. URLs without a rule are searched for terms by one Aho-Corasick pass. A
term counts only where no letter touches it, and the words of a phrase may be parted
by any signs; a strict term reaches the limit by itself, soft terms must meet in
several different ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import ascii_lower

#: Summed weight that blocks a URL.
LIMIT = 2
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def read_terms(path: str | Path = Path(__file__).with_name("url_terms.txt")) -> dict[str, int]:
    """Weights by term, from lines of a weight, a language and the terms; ``#`` starts a comment line."""
    lines = [line.split() for line in Path(path).read_text(encoding="utf-8").splitlines() if not line.startswith("#")]
    return {term: int(line[0]) for line in lines for term in line[2:]}


@dataclass(frozen=True)
class UrlRule:
    """``site`` is a host and the start of a path, such as ``example.org/es/``."""

    verdict: str
    site: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def weigh(url: str, terms: ahocorasick.Automaton) -> int:
    """Summed weight of the different terms that stand free in the URL."""
    text = f"-{_BETWEEN_WORDS.sub('-', unquote(url).lower())}-"
    return sum(dict(found for _, found in terms.iter(text)).values()) if len(terms) else 0


def automaton(weights: Mapping[str, int]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term, weight in weights.items():
        terms.add_word(f"-{term}-", (term, weight))
    terms.make_automaton()
    return terms


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = (), terms: Mapping[str, int] | None = None,
               limit: int = LIMIT, url: str = "url") -> DataFrame:
    """One row per page: ``page`` (all its columns), host, path, rule, weight, verdict.

    ``terms`` are weights by lower-case term, the words of a phrase joined by hyphens;
    the default is the vocabulary of ``url_terms.txt``.

    A NULL url, or one without ``://``, has an empty host and path and meets no
    rule; the vocabulary still reads it (NULL weighs 0 and is allowed). Of two
    rules with the same site the first wins. Repeated rows are each judged.
    """
    weights = read_terms() if terms is None else dict(terms)

    @F.pandas_udf("long")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = automaton(weights)
        for batch in batches:
            yield batch.map(lambda text: weigh(text, known)).astype("int64")

    host, path = host_and_path(F.col("url_text"))
    judged = (pages.select(F.struct("*").alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url_text"))
              .select("page", "url_text", host.alias("host"), path.alias("path")))
    rule, said = F.lit(None).cast("string"), F.lit(None).cast("string")
    for entry in sorted(reversed(rules), key=lambda r: len(r.site)):
        site, slash, start = entry.site.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith("." + site)) & F.col("path").startswith(slash + start)
        rule, said = F.when(fits, entry.site).otherwise(rule), F.when(fits, entry.verdict).otherwise(said)
    return (judged.select("page", "host", "path", rule.alias("rule"), said.alias("said"),
                          weight("url_text").alias("weight"))
            .select("page", "host", "path", "rule", "weight",
                    F.coalesce("said", F.when(F.col("weight") >= limit, "block").otherwise("allow")).alias("verdict")))
