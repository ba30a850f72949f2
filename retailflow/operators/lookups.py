"""Left joins to lookup tables that stay even when many ids are NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# NULL ids are spread over this many placeholder keys, so they do not all land
# in one join partition.
NULL_ID_SPREAD = 1024


def left_lookup(df: DataFrame, lookup: DataFrame, fk: str, pk: str, spread_by: Sequence[str]) -> DataFrame:
    """Left join on ``fk = pk`` where a NULL ``fk`` cannot pile up in one task.

    A NULL id is replaced, for the join only, by one of ``NULL_ID_SPREAD``
    negative placeholders chosen by hashing the columns ``spread_by``. The
    extra condition on the original id keeps a placeholder from ever
    matching, so the result equals the plain left join.
    """
    spread = F.coalesce(F.col(fk), -(F.pmod(F.xxhash64(*spread_by), F.lit(NULL_ID_SPREAD)) + 1))
    keyed = df.withColumn("__join_id", spread)
    cond = [keyed["__join_id"] == lookup[pk], keyed[fk].isNotNull()]
    return keyed.join(lookup, cond, "left").drop("__join_id")
