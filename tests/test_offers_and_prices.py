"""Cross-sell offers, campaign effects and price elasticities on small made-up purchases."""

from __future__ import annotations

from basketlens.operators import campaigns, cross_sell, prices, weekly

LINES = ("household_id long, basket_id long, day int, product_id long, store_id long, week_no int, "
         "quantity long, sales_value decimal(18,2)")


def lines(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(*r[:-1], Decimal(r[-1])) for r in rows], LINES)


def test_offers_are_the_same_joined_by_a_shuffle(spark, monkeypatch):
    products = spark.createDataFrame([(i, f"kind {i % 7}" if i % 9 else None) for i in range(30)],
                                     "product_id long, commodity_desc string")
    bought = lines(spark, [(h, b, b, (h * 5 + b * b * 3 + k) % 31, 1, 1, 1, "1.00")
                           for h in range(12) for b in range(3) for k in range(h % 3 + 1)])
    sent = sorted(cross_sell.cross_sell_offers(bought, products, 3).collect())
    monkeypatch.setattr(cross_sell, "BROADCAST_BYTES", -1)
    assert sent and sent == sorted(cross_sell.cross_sell_offers(bought, products, 3).collect())


def test_households_are_scored_without_a_row_per_affinity(spark, monkeypatch, capsys):
    """Each household's scores are summed in its task, in blocks of any size, and equal
    those of a plain calculation."""
    monkeypatch.setattr(cross_sell, "BLOCK_CELLS", 20)
    products = spark.createDataFrame([(i, f"kind {i}") for i in range(8)], "product_id long, commodity_desc string")
    held = {(h, b): {(h * 3 + b * k * k + k) % 8 for k in range(3)} for h in range(9) for b in range(2)}
    bought = lines(spark, [(h, b, b, p, 1, 1, 1, "1.00") for (h, b), basket in held.items() for p in basket])
    offers = cross_sell.cross_sell_offers(bought, products, 3)
    offers.explain()
    assert "affinity" not in capsys.readouterr().out
    count = lambda *kinds: sum(basket.issuperset(kinds) for basket in held.values())
    expected = []
    for h in range(9):
        has = held[h, 0] | held[h, 1]
        scores = {p: round(sum(count(p, q) / (count(p) * count(q)) ** 0.5 for q in has if count(p, q)), 9)
                  for p in set(range(8)) - has}
        best = sorted((-s, p) for p, s in scores.items() if s > 0)[:3]
        expected += [(h, rank, f"kind {p}", -s) for rank, (s, p) in enumerate(best, 1)]
    assert expected and sorted(map(tuple, offers.collect())) == expected


def test_placements_are_summed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(weekly, "TASK_ROWS", 3)
    bought = lines(spark, [(1, 1, 1, p, store, week, 1, v) for p, store, week, v in (
        (1, 1, 1, "2"), (1, 1, 1, "3"), (1, 2, 1, "4"), (1, 1, 2, "5"), (2, 1, 1, "6"), (None, 1, 1, "7"))])
    placed = spark.createDataFrame(
        [(1, 1, 1, "5", None), (1, 1, 1, "5", None), (1, 2, 1, "0", None), (2, 1, 1, None, "A"), (3, 1, 1, "1", "A")],
        "product_id long, store_id long, week_no int, display string, mailer string")
    effect = weekly.display_mailer_effect(bought, placed)
    assert effect.rdd.getNumPartitions() == 4  # of nine lines and placements
    assert sorted(map(tuple, effect.collect())) == [
        (1, 1, 5.0, 1, 4.0, 1), (1, 2, 0.0, 0, 5.0, 1), (2, 1, 6.0, 1, 0.0, 0)]


def test_a_campaign_is_measured_against_all_others(spark):
    days = [(1, 1, "10"), (1, 3, "30"), (2, 2, "8"), (2, 4, "12"), (3, 3, "2"), (3, 9, "100")]
    bought = lines(spark, [(h, d, d, 1, 1, 1, 1, v) for h, d, v in days])
    known = spark.createDataFrame([(1, 3, 4), (2, 1, 2), (3, 8, 10), (4, 4, 3), (5, 3, 4)],
                                  "campaign_id long, start_day int, end_day int")
    links = spark.createDataFrame([(1, 1), (1, 1), (99, 1), (1, 3)], "household_id long, campaign_id long")
    got = {r[0]: tuple(r)[1:] for r in campaigns.incremental_sales(bought, known, links).collect()}
    assert got == {1: (1, 2, 10.0, 30.0, 4.0, 7.0, 17.0), 2: (0, 3, *[None] * 5), 3: (1, 2, *[None] * 5),
                   4: (0, 3, *[None] * 5), 5: (0, 3, None, None, 6.0, 44 / 3, None)}


def test_elasticity_of_a_known_demand(spark):
    """Units fall with the square of the price; product 2 keeps its price, product 3 is only returned."""
    rows = [(1, w, w, 1, 1, w, 3600 // p ** 2, str(3600 // p)) for w, p in enumerate((1, 2, 3, 4, 5, 6))]
    rows += [(1, w, w, 2, 1, w, w + 1, str(3 * (w + 1))) for w in range(4)] + [(1, 1, 1, 3, 1, 1, -1, "-2")]
    got = {r[0]: (r[1], r[2]) for r in prices.price_elasticity(lines(spark, rows)).collect()}
    assert got.keys() == {1, 2} and got[2] == (4, None)
    assert got[1][0] == 6 and abs(got[1][1] + 2) < 1e-9


def test_no_purchases(spark):
    none = lines(spark, [])
    known = spark.createDataFrame([(1, 3, 4)], "campaign_id long, start_day int, end_day int")
    links = spark.createDataFrame([(1, 1)], "household_id long, campaign_id long")
    products = spark.createDataFrame([(1, "a")], "product_id long, commodity_desc string")
    assert [tuple(r) for r in campaigns.incremental_sales(none, known, links).collect()] == [(1, 0, 0, *[None] * 5)]
    assert not cross_sell.cross_sell_offers(none, products).collect()
    assert not prices.price_elasticity(none).collect()
