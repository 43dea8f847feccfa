"""The snapshot and dashboard jobs against independent computations."""

import tempfile

import duckdb

from tejado.functions import text
from tejado.plans import crawls

from conftest import as_rows, duck_for, table_dir


def test_append_pages_keeps_every_row(spark):
    from tejado.plans import pages

    d = table_dir("odd")
    both = pages.append_pages(spark, d)
    counts = {r["source"]: r["count"] for r in both.groupBy("source").count().collect()}
    assert counts["card_table"] == spark.read.parquet(f"{d}/scraped_cards.parquet").count()
    assert counts["pages"] == pages.explode_cards(spark, d).count()


def test_price_changes_match_a_python_walk_over_crawls(spark):
    from decimal import Decimal

    from tejado.plans import cards, cards_sql

    d = table_dir("sf0.1")
    con = duck_for(d)
    rows = con.execute(f"""{cards_sql.LISTINGS}
        SELECT link, crawl_id, min(scraped_at), min(price_usd) FROM listings
        WHERE price_usd IS NOT NULL GROUP BY link, crawl_id""").fetchall()
    by_link = {}
    for link, crawl_id, at, price in rows:
        by_link.setdefault(link, []).append((at, crawl_id, price))
    expected = []
    for link, seen in by_link.items():
        seen.sort()
        for (_, prev_crawl, prev_price), (at, crawl_id, price) in zip(seen, seen[1:]):
            if price != prev_price:
                expected.append((link, crawl_id, prev_crawl, Decimal(price) - Decimal(prev_price)))
    got = [(r["link"], r["crawl_id"], r["previous_crawl_id"], r["change"])
           for r in cards.listing_price_changes(spark, d).collect()]
    assert expected and as_rows(got) == as_rows(expected)


def test_approximate_city_figures_within_their_bounds(spark):
    from tejado.plans import cards, cards_sql

    d = table_dir("sf0.1")
    con = duck_for(d)
    exact = dict(con.execute(f"""{cards_sql.LISTINGS}
        SELECT city, count(DISTINCT link) FROM listings WHERE city IS NOT NULL AND city <> '' GROUP BY city""").fetchall())
    approx = {r["city"]: r["distinct_links"] for r in cards.approx_distinct_listings_by_city(spark, d).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - n) <= 0.05 * n for c, n in exact.items())

    prices = {}
    for city, p in con.execute(f"""{cards_sql.LISTINGS}
            SELECT city, CAST(price_usd AS DOUBLE) FROM listings
            WHERE city IS NOT NULL AND city <> '' AND price_usd IS NOT NULL""").fetchall():
        prices.setdefault(city, []).append(p)
    medians = {r["city"]: r for r in cards.approx_median_price_by_city(spark, d).collect()}
    assert set(medians) == set(prices)
    for city, ps in prices.items():
        v, n = medians[city]["median_price"], len(ps)
        assert medians[city]["priced"] == n
        assert sum(p <= v for p in ps) >= 0.49 * n and sum(p >= v for p in ps) >= 0.49 * n


def test_newest_only_is_the_main_job_without_flagged_pages(spark):
    d = table_dir("sf0.1")
    main = crawls.run_final_job(spark, d, tempfile.mkdtemp(prefix="tejado-main-"))
    strict = crawls.run_final_job(spark, d, tempfile.mkdtemp(prefix="tejado-strict-"), require_newest=True)
    flagged = {r["page_id"] for r in main.flagged_pages.collect()}
    assert flagged
    expected = [r for r in main.listings.collect() if r["page_id"] not in flagged]
    assert as_rows(strict.listings.collect()) == as_rows(expected)
    assert as_rows(strict.flagged_pages.collect()) == as_rows(main.flagged_pages.collect())


def test_both_columns_add_the_second_type_label(spark):
    import re

    from tejado.plans import pages

    d = table_dir("sf0.01")
    out = crawls.run_final_job(spark, d, tempfile.mkdtemp(prefix="tejado-both-"), second_type="both")
    raw = {(r["page_id"], r["row_no"], r["col_no"]): r for r in pages.extract_cards_all_pages(
        spark, d, tempfile.mkdtemp(prefix="tejado-cards-")).collect()}
    rows = out.listings.collect()
    assert any(r["col_no"] == 1 and raw[(r["page_id"], r["row_no"], r["col_no"])]["type2"] is not None for r in rows)
    for r in rows:
        c = raw[(r["page_id"], r["row_no"], r["col_no"])]
        combined = c["type1"] + " " + c["type2"] if c["type2"] is not None else c["type1"]
        assert r["type"] == re.sub(r"^,\s*", "", combined, count=1)
