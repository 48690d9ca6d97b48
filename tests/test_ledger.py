"""The ledger: availability checks, receipts, appends and the ordered stock fold."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark import schemas
from tallyspark.operators import stock_fold
from tallyspark.operators.stock_fold import fold_movements
from tallyspark.plans import ledger

D = dt.date(2026, 1, 5)


def _products(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def _movements(spark, rows):
    full = [(p, s, D, a, b, "r", dt.datetime(2026, 1, 5) + dt.timedelta(seconds=s)) for p, s, a, b in rows]
    return spark.createDataFrame(full, schemas.MOVEMENTS)


def _empty_ledger(spark):
    return spark.createDataFrame([], schemas.LEDGER)


def brute_force(stock: dict[str, int], moves: list[tuple[str, int, int, int]]):
    """Apply requests one at a time, as a reference."""
    out = {}
    balance = dict(stock)
    for p, s, a, b in sorted(set(moves), key=lambda m: (m[0], m[1])):
        if (p, s) in out:
            continue
        if p not in balance:
            out[(p, s)] = ("not_found", None)
            continue
        cur = balance[p]
        if not ((a >= 1 and b == 0) or (b >= 1 and a == 0)):
            out[(p, s)] = ("invalid_quantity", cur)
        elif b > cur:
            out[(p, s)] = ("insufficient_stock", cur)
        else:
            balance[p] = cur + a - b
            out[(p, s)] = ("ok", balance[p])
    return out, balance


def test_hand_worked_sequence_from_zero(spark):
    products = _products(spark, [("u1", "1", "bolt", "metal", 0)])
    moves = [("u1", 1, 5, 0), ("u1", 2, 0, 8), ("u1", 3, 0, 3), ("u1", 4, 4, 1), ("u1", 5, 0, 2),
             ("nope", 1, 1, 0)]
    result = ledger.apply_movements(products, _empty_ledger(spark), _movements(spark, moves))
    got = {(r.product_uuid, r.seq): (r.status, r.stock_after) for r in result.outcomes.collect()}
    assert got == {
        ("u1", 1): ("ok", 5), ("u1", 2): ("insufficient_stock", 5), ("u1", 3): ("ok", 2),
        ("u1", 4): ("invalid_quantity", 2), ("u1", 5): ("ok", 0), ("nope", 1): ("not_found", None),
    }
    assert result.ledger.count() == 3
    assert result.products.first().stock == 0


def test_repeated_deliveries_count_once_and_keys_are_stable(spark):
    products = _products(spark, [("u1", "1", "bolt", None, 2)])
    moves = [("u1", 1, 0, 2), ("u1", 1, 0, 2), ("u1", 2, 3, 0)]
    first = ledger.apply_movements(products, _empty_ledger(spark), _movements(spark, moves))
    second = ledger.apply_movements(products, _empty_ledger(spark), _movements(spark, moves))
    assert first.outcomes.count() == 2
    keys1 = sorted(r.uuid for r in first.ledger.collect())
    keys2 = sorted(r.uuid for r in second.ledger.collect())
    assert keys1 == keys2 and len(set(keys1)) == 2


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.sampled_from([1, 3, 7, 16, 40]))
def test_fold_equals_one_at_a_time(spark, seed, parts):
    """Hot products cut into many slices, with sales that fail across slice borders."""
    rng = random.Random(seed)
    stock = {f"p{i}": rng.choice([0, 0, 3, 10, 50]) for i in range(4)}
    moves = []
    for seq in range(rng.randint(20, 160)):
        p = rng.choice(["p0", "p0", "p0", "p1", "p2", "p3", "ghost"])
        kind = rng.random()
        if kind < 0.45:
            moves.append((p, seq, 0, rng.randint(1, 9)))
        elif kind < 0.9:
            moves.append((p, seq, rng.randint(1, 6), 0))
        else:
            moves.append((p, seq, rng.randint(0, 2), rng.randint(-1, 2)))
    moves += rng.sample(moves, k=min(5, len(moves)))
    expected, final = brute_force(stock, moves)
    products = _products(spark, [(p, p, p, None, s) for p, s in stock.items()])
    sliced = fold_movements(products, _movements(spark, moves), partitions=parts)
    got = {(r.product_uuid, r.seq): (r.status, r.stock_after) for r in sliced.collect()}
    result = ledger.apply_movements(products, _empty_ledger(spark), _movements(spark, moves))
    new_stock = {r.uuid: r.stock for r in result.products.collect()}
    assert got == expected
    assert {(r.product_uuid, r.seq): (r.status, r.stock_after) for r in result.outcomes.collect()} == expected
    assert new_stock == final
    assert all(v[1] is None or v[1] >= 0 for v in got.values())


def test_fold_resolves_slices_that_oversell(spark):
    """One product spread over many slices whose entries run short: several passes."""
    moves = []
    seq = 0
    for _ in range(30):
        moves.append(("hot", seq, 0, 7))      # fails while stock is low
        seq += 1
        moves.append(("hot", seq, 2, 0))
        seq += 1
    products = _products(spark, [("hot", "h", "hot", None, 1)])
    got = {r.seq: (r.status, r.stock_after)
           for r in fold_movements(products, _movements(spark, moves), partitions=12).collect()}
    expected, _ = brute_force({"hot": 1}, moves)
    assert got == {s: v for (_, s), v in expected.items()}


def test_refused_sales_in_many_slices_take_no_more_passes(spark, monkeypatch):
    moves = [("hot", s, 0, 9) if s % 3 else ("hot", s, 4, 0) for s in range(240)]
    moves += [("never", s, 0, 5) for s in range(240)]
    products = _products(spark, [("hot", "h", "hot", None, 1), ("never", "n", "never", None, 4)])
    passes = []
    run = stock_fold._pass
    monkeypatch.setattr(stock_fold, "_pass", lambda *args, **kwargs: passes.append(kwargs) or run(*args, **kwargs))
    got = {(r.product_uuid, r.seq): (r.status, r.stock_after)
           for r in fold_movements(products, _movements(spark, moves), partitions=24).collect()}
    assert got == brute_force({"hot": 1, "never": 4}, moves)[0]
    assert passes == [{}, {"refold": True}]


@given(low=st.integers(0, 9), width=st.integers(0, 60),
       requests=st.lists(st.tuples(st.booleans(), st.integers(1, 25)), max_size=40))
def test_exit_map_equals_selling_from_every_stock(low, width, requests):
    exits = stock_fold.ExitMap(low, low + width)
    expected = {stock: stock for stock in range(low, low + width + 1)}
    for receipt, units in requests:
        (exits.receive if receipt else exits.sell)(units)
        expected = {e: s + units if receipt else s - units if s >= units else s for e, s in expected.items()}
    rows = sorted(exits.rows())
    assert {entry: stock_fold.exit_stock(rows, entry) for entry in expected} == expected
    assert len(exits.tracks) <= max([1, *(units + 1 for _, units in requests)])


def test_unknown_hot_product_spans_slices(spark):
    moves = [("ghost", s, 1, 0) for s in range(40)] + [("a", 1, 0, 1)]
    products = _products(spark, [("a", "1", "a", None, 1)])
    got = {(r.product_uuid, r.seq): (r.status, r.stock_after)
           for r in fold_movements(products, _movements(spark, moves), partitions=9).collect()}
    assert got == brute_force({"a": 1}, moves)[0]


def test_check_availability_judges_each_sale_alone(spark):
    products = _products(spark, [("u1", "1", "bolt", None, 5)])
    moves = [("u1", 1, 0, 5), ("u1", 2, 0, 6), ("u1", 3, 2, 0), ("x", 4, 0, 1)]
    got = {r.seq: (r.status, r.remaining)
           for r in ledger.check_availability(products, _movements(spark, moves)).collect()}
    assert got == {1: ("ok", 0), 2: ("insufficient_stock", None), 4: ("not_found", None)}


def test_receive_stock_books_every_receipt(spark):
    products = _products(spark, [("u1", "1", "bolt", None, 5), ("u2", "2", "nut", None, 0)])
    moves = [("u1", 1, 3, 0), ("u1", 2, 4, 0), ("u1", 2, 4, 0), ("u2", 3, 0, 1), ("x", 4, 9, 0)]
    result = ledger.receive_stock(products, _empty_ledger(spark), _movements(spark, moves))
    assert [tuple(r) for r in result.outcomes.collect()] == [("u1", 2, 7, 12)]
    rows = result.ledger.collect()
    assert len(rows) == 2 and {r.remarks for r in rows} == {ledger.RECEIPT_REMARK}
    assert {r.uuid: r.stock for r in result.products.collect()} == {"u1": 12, "u2": 0}


def test_append_refuses_unknown_products(spark):
    products = _products(spark, [("u1", "1", "bolt", None, 5)])
    moves = [("u1", 1, 0, 50), ("x", 2, 1, 0)]
    result = ledger.append_ledger_rows(products, _empty_ledger(spark), _movements(spark, moves))
    got = {r.seq: (r.status, r.product_id) for r in result.outcomes.collect()}
    assert got == {1: ("appended", "1"), 2: ("not_found", None)}
    assert result.ledger.count() == 1


def test_low_stock_alerts_in_batch(spark):
    products = _products(spark, [("u1", "1", "bolt", None, 12)])
    moves = [("u1", 1, 0, 2), ("u1", 2, 0, 1), ("u1", 3, 5, 0), ("u1", 4, 0, 8)]
    applied = fold_movements(products, _movements(spark, moves))
    got = [(r.seq, r.stock_after) for r in ledger.low_stock_alerts(applied, 10).collect()]
    assert sorted(got) == [(2, 9), (4, 6)]
