"""What each filter removes, in every order in which filters can be applied.

Each filter hands in one table with the ids of the documents that fail it. What a
filter removes depends only on which filters ran before it, not on their order: the
documents in its own table (a left-semi join) that stand in none of theirs (left-anti
joins). Documents that pass all filters take part in no join but the first, and the
orders are put together from counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.columns import stored

#: Stands for a missing id, so that it comes after all others.
LAST = (1 << 63) - 1


def failing_rows(documents: DataFrame, rules: Mapping[str, Column]) -> dict[str, DataFrame]:
    """One stored table of ``row`` per rule: the documents for which it is true."""
    return {name: stored(documents.where(rule).select("row"), f"failing-{name}") for name, rule in rules.items()}


def repeated_rows(documents: DataFrame, content: str, key: str) -> DataFrame:
    """A stored table of ``row``: documents whose content a smaller key has too.

    A NULL key is larger than all others. Rows with equal key and content don't
    repeat each other.
    """
    placed = documents.select("row", content, F.coalesce(key, F.lit(LAST)).alias("place"))
    first = placed.groupBy(content).agg(F.min("place").alias("place"))
    return stored(placed.join(first, [content, "place"], "left_anti").select("row"), "failing-repeated")


def audit(documents: DataFrame, failing: Mapping[str, DataFrame], part: str, losses: Sequence[str]) -> DataFrame:
    """Every order of the filters, step by step, for every part of the documents.

    ``documents`` has a unique ``row``, a ``part`` column without NULLs and boolean columns
    ``losses``; ``failing`` has a table of rows per filter, named by one letter each. Returns
    part, filter_order, step, and as counts: kept after the step, removed by it, redundant
    (failing, but gone before), unique_fails (failing no other filter), each loss among the
    removed, and shapley (what the filter removes, summed over all orders). Steps that
    remove nothing are rows too; a table without documents has none.
    """
    bit = {name: 1 << place for place, name in enumerate(failing)}
    everything = (1 << len(bit)) - 1
    documents = documents.select("row", F.col(part).alias("part"), *losses)
    failed = reduce(DataFrame.union, (documents.join(rows, "row", "left_semi").withColumn("filter", F.lit(bit[name]))
                                      for name, rows in failing.items()))
    left = (failed.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything))))
            .where(F.col("before").bitwiseAND(F.col("filter")) == 0))
    for name, rows in failing.items():
        gone = rows.select(F.col("row").alias("gone"))
        ran = F.col("before").bitwiseAND(F.lit(bit[name])) != 0
        left = left.join(gone, (F.col("row") == F.col("gone")) & ran, "left_anti")
    removed = stored(left.groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), *(F.count_if(loss).alias(loss) for loss in losses)), "removed")

    ran = F.bit_count("before")
    orders = reduce(lambda other, n: F.when(ran == n, factorial(n) * factorial(len(bit) - 1 - n)).otherwise(other),
                    range(len(bit)), F.lit(0))
    of_filter = removed.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("fails"),
        F.sum(F.when(F.col("before") + F.col("filter") == everything, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * orders).alias("shapley"))

    names = F.lit(",".join(map("".join, permutations(bit))))
    place = lambda text: reduce(lambda total, name: total + F.when(F.contains(text, F.lit(name)), bit[name]).otherwise(0), bit, F.lit(0))
    steps = (documents.groupBy("part").agg(F.count("*").alias("documents"))
             .withColumn("filter_order", F.explode(F.split(names, ",")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(bit)))))
             .withColumn("before", place(F.expr("left(filter_order, step - 1)")))
             .withColumn("filter", place(F.expr("substr(filter_order, step, 1)"))))
    # What is kept after a step: all documents without those that this and earlier steps removed.
    counts = (steps.join(removed, ["part", "filter", "before"], "left").join(of_filter, ["part", "filter"], "left")
              .na.fill(0, ["removed", *losses, "fails", "unique_fails", "shapley"]))
    return counts.select(
        "part", "filter_order", "step",
        F.expr("documents - sum(removed) over (partition by part, filter_order order by step)").alias("kept"),
        "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *losses, "shapley")
