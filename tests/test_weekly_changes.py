"""Changes of the weekly fact per arrival day against a full build after every day."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from rawdata import CALENDAR_DDL, INVENTORY_DDL, SALES_DDL, calendar_rows, money, write_raw

from retailflow.functions.measures import day_key
from retailflow.operators.weekly import weekly_sales_inventory
from retailflow.plans import facts, incremental
from retailflow.plans.context import JobContext
from retailflow.schemas import WEEKLY_SALES_INVENTORY_COLUMNS

FIRST = 2459218  # 2021-01-03, a Sunday
KEY = ("warehouse_sk", "item_sk", "sold_wk_sk")


def _by_key(rows) -> dict:
    return {tuple(row[c] for c in KEY): tuple(row[c] for c in WEEKLY_SALES_INVENTORY_COLUMNS) for row in rows}


def test_changes_of_every_arrival_day(spark, tmp_path):
    """Made-up lines: late, repeated and returned ones, several stock counts in a week, unknown warehouses and days."""
    rng, folder = random.Random(9), str(tmp_path)
    landed = [dt.datetime(2021, 2, day, hour) for day in (1, 2, 3, 5, 8, 9) for hour in (0, 23)]
    line = lambda: (rng.choice([FIRST + rng.randrange(21)] * 9 + [None, 17]), rng.randrange(3), rng.choice([1, 2, None]),
                    rng.choice([1, 2, 5, -4, -6, None]), money("2.50"), money("0.50"), 1, rng.choice(landed))
    for table, p in (("catalog_sales", "cs"), ("web_sales", "ws")):
        rows = [line() for _ in range(80)]
        write_raw(spark, folder, table, rows + rows[:5], SALES_DDL.format(p=p))
    write_raw(spark, folder, "date_dim", calendar_rows(FIRST, dt.date(2021, 1, 3), 28), CALENDAR_DDL)
    write_raw(spark, folder, "inventory", [(FIRST + d, i, w, rng.choice([0, 1, None])) for d in (1, 2, 9) for i in range(3) for w in (1, 2)],
              INVENTORY_DDL)

    ctx, expected, before = JobContext.open(spark, folder, "test-changes"), [], {}
    for day in sorted({at.date() for at in landed}):
        upto = F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1))
        for table in ("catalog_sales", "web_sales"):
            ctx.raw.read(table).where(upto).write.mode("overwrite").parquet(f"{folder}/{day}/{table}.parquet")
        part = JobContext.open(spark, f"{folder}/{day}", "test-changes-day")
        now = _by_key(weekly_sales_inventory(facts.line_sales(part), ctx.raw.date_dim, ctx.raw.inventory).collect())
        for key in now.keys() | before.keys():
            if now.get(key) != before.get(key):
                change = "delete" if key not in now else "insert" if key not in before else "update"
                expected.append((day, key, change, now.get(key, key + (None,) * (len(WEEKLY_SALES_INVENTORY_COLUMNS) - 3))))
        before = now
    assert {row[2] for row in expected} == {"insert", "update", "delete"}
    seen = lambda rows: sorted(((r.arrival_date, tuple(r[c] for c in KEY), r.change, tuple(r[c] for c in WEEKLY_SALES_INVENTORY_COLUMNS))
                                for r in rows), key=repr)
    assert seen(incremental.weekly_fact_changes_by_arrival(spark, folder).collect()) == sorted(expected, key=repr)

    # One run per day, and one of them repeated, gives the same changes and keeps the fact current.
    day_keys = [spark.range(1).select(day_key(F.lit(day))).first()[0] for day in sorted({at.date() for at in landed})]
    for after, upto in zip([None, *day_keys], day_keys):
        changes = incremental.apply_arrivals(ctx, after, upto)
    changes = incremental.apply_arrivals(ctx, day_keys[-2], day_keys[-1])
    assert seen(changes.collect()) == sorted(expected, key=repr)
    assert _by_key(ctx.store.read(incremental.WEEKLY_CURRENT).collect()) == before


def test_all_changes_give_the_full_build(spark, small):
    changes = incremental.weekly_fact_changes_by_arrival(spark, small).orderBy("arrival_date").collect()
    fact: dict = {}
    for row in changes:
        fact |= _by_key([row])
        if row.change == "delete":
            del fact[tuple(row[c] for c in KEY)]
    assert fact == _by_key(facts.build_weekly_sales_inventory(spark, small).collect())
