"""Stock movements and transfers against SQL that pairs counts with lines and warehouses with warehouses."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from oracle import assert_same

from retailflow.operators.stock import transfers
from retailflow.plans import stock


def test_movements(spark, medium):
    assert assert_same(stock.stock_movements_between_counts(spark, medium), stock.STOCK_MOVEMENTS_SQL, medium) > 100


def test_transfer_plan(spark, medium):
    assert assert_same(stock.stock_transfer_plan(spark, medium), stock.STOCK_TRANSFERS_SQL, medium) > 100


@pytest.mark.parametrize("largest", [3, 40])
def test_transfers_keep_within_what_is_there(spark, largest):
    """Made-up positions, with ties, weeks that can't be covered and weeks without need."""
    rng = random.Random(largest)
    positions = {(week, item, warehouse): rng.randint(-largest, largest)
                 for week in range(8) for item in range(12) for warehouse in range(rng.randrange(9))}
    found = transfers(spark.createDataFrame(
        [(*key, spare) for key, spare in positions.items()], "sold_wk_sk bigint, item_sk bigint, warehouse_sk bigint, spare bigint")).collect()
    sent, received, moved = defaultdict(int), defaultdict(int), defaultdict(list)
    for week, item, source, target, quantity in found:
        assert quantity > 0
        sent[week, item, source] += quantity
        received[week, item, target] += quantity
        moved[week, item].append((source, target, quantity))
    assert all(quantity <= positions[key] for key, quantity in sent.items())
    assert all(quantity <= -positions[key] for key, quantity in received.items())
    for group in {key[:2] for key in positions}:
        spares = [spare for key, spare in positions.items() if key[:2] == group]
        wanted = min(sum(s for s in spares if s > 0), -sum(s for s in spares if s < 0))
        assert sum(quantity for _, _, quantity in moved[group]) == wanted
        assert not wanted or len(moved[group]) < len({s for s, _, _ in moved[group]} | {t for _, t, _ in moved[group]})
