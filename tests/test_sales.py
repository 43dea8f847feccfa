"""Sales, time on the market, same properties, crawl gaps and recleaned files against plain computations."""

import csv
import io
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tejado.operators.components import components
from tejado.plans import cards, exports, gaps, properties, sales
from tejado.sources.tables import read_table

from conftest import assert_same_rows, table_dir

FOLDERS = ("sf0.01", "odd")


def fold(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return re.sub(r"\s+", " ", plain.lower().strip())


def secure(url):
    return re.sub("^http://", "https://", url)


def plain_county(city):
    parts = [p for p in (city or "").split(",") if p.strip()]
    return re.split(r"\s-\s", parts[-1])[0].strip() if parts else ""


def plain_lives(spark, folder):
    """[(county, price, whole days, sold)] of all listings with a county."""
    places = ("page_id", "row_no", "col_no")
    prices = {tuple(r[c] for c in places): r.price_usd for r in cards.parse_price(spark, folder).collect()}
    times = {tuple(r[c] for c in places): r.scraped_at for r in read_table(spark, folder, "scraped_cards").collect()}
    shown, found, gone = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in cards.cards_to_clean_listings(spark, folder).collect():
        if r.link:
            slot = tuple(r[c] for c in places)
            shown[secure(r.link)].append((times[slot], *(-x for x in slot), r.city, prices[slot]))
    for r in read_table(spark, folder, "detail_fetches").where("url IS NOT NULL").collect():
        {200: found, 304: found, 404: gone}.get(r.status_code, defaultdict(list))[secure(r.url)].append(r.requested_at)
    lives = []
    for link, seen in shown.items():
        *_, city, price = max(seen, key=lambda s: s[:4])
        sign = max([s[0] for s in seen] + found[link])
        later = [t for t in gone[link] if t > sign]
        if plain_county(city):
            lives.append((plain_county(city), price, (min(later, default=sign) - min(s[0] for s in seen)).days, bool(later)))
    return lives


def by_county(lives):
    """{shown spelling: its listings}"""
    groups = defaultdict(list)
    for life in lives:
        groups[fold(life[0])].append(life)
    return {min(Counter(x[0] for x in g).items(), key=lambda kv: (-kv[1], kv[0]))[0]: g for g in groups.values()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_and_time_on_market(spark, folder):
    d = table_dir(folder)
    groups = by_county(plain_lives(spark, d))
    totals, ages = [], []
    for name, lives in groups.items():
        prices = [p for _, p, _, _ in lives if p is not None]
        totals.append((name, len(lives), sum(s for *_, s in lives), float(sum(prices)) / len(prices) if prices else None))
        left = 1.0
        for day in sorted({days for _, _, days, sold in lives if sold}):
            on_offer = sum(days >= day for _, _, days, _ in lives)
            sold = sum(days == day and s for _, _, days, s in lives)
            left *= 1 - sold / on_offer
            ages.append((name, day, on_offer, sold, left))
    assert ages and any(len({x[0] for x in g}) > 1 for g in groups.values())
    assert_same_rows(sales.county_sales_job(spark, d).collect(), totals)
    assert_same_rows(sales.time_on_market_job(spark, d).collect(), ages)


def test_county_of_a_city_text(spark):
    cities = ["Sur, Bahía - Norte", "Bahía-Norte", " , ", "Bahía, ", "a - b - c", "x, - y", "", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cities)], "i int, city string")
    got = [r[0] for r in rows.orderBy("i").select(sales.county(F.col("city"))).collect()]
    assert [g or "" for g in got] == [plain_county(c) for c in cities] == ["Bahía", "Bahía-Norte", "", "Bahía", "a", "", "", ""]


def test_unsold_listings_count_up_to_their_age(spark):
    ages = spark.createDataFrame([("A", 2, 1, 1), ("A", 5, 1, 0), ("A", 9, 1, 1)], "county string, days int, n bigint, sold bigint")
    assert_same_rows(sales.share_left(ages, "county").collect(), [("A", 2, 3, 1, 2 / 3), ("A", 9, 1, 1, 0.0)])


def roots(pairs):
    """{node: smallest node of its component}"""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_random_links(spark):
    rng = np.random.default_rng(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(150)]
    star = [("s500", f"s{i:03}") for i in range(300)]
    others = [(f"r{a:03}", f"r{b:03}") for a, b in rng.integers(0, 400, (260, 2))]
    pairs = [*chain, *star, *others, ("x", "x"), *chain[:5]]
    got = components(spark.createDataFrame(pairs, "a string, b string"), "a", "b").collect()
    assert {r.node: r.root for r in got} == {n: r for n, r in roots(pairs).items() if n != r}
    assert len(got) == len({r.node for r in got})
    assert components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_same_properties(spark, folder):
    d = table_dir(folder)
    prices = {(r.page_id, r.row_no, r.col_no): r.price_usd for r in cards.parse_price(spark, d).collect()}
    pairs, known = [], defaultdict(list)
    for r in cards.cards_to_clean_listings(spark, d).where("link <> ''").collect():
        what = fold(r.title), fold(r.location)
        pairs.append((r.link, r.link))
        if not {"", "n/a"} & set(what):
            pairs.append((r.link, "~" + repr(what)))  # sorts after every link
        known[r.link].append(prices[r.page_id, r.row_no, r.col_no])
    root = roots(pairs)
    groups = defaultdict(list)
    for link in known:
        groups[root[link]].append(link)
    expected = []
    for first, links in groups.items():
        found = [p for x in links for p in known[x] if p is not None]
        expected += [(x, first, len(links), min(found, default=None), max(found, default=None)) for x in links]
    assert_same_rows(properties.same_property_job(spark, d).collect(), expected)


def test_links_go_together_from_one_to_the_next(spark):
    # Made-up listings: a-b agree in one pair of texts, b-c in another; d shares a title only; e and f say nothing.
    made = [("c", "Casa  azul", "Centro", "$5"), ("b", "CASA AZUL ", "céntro", "$7"), ("b", "Apto", "Playa", "Llame"), ("a", "apto", "Playa", "$9"),
            ("d", "Apto", "Monte", ""), ("e", "N/A", "Sur", "$1"), ("f", "n/a", "Sur", "$2")]
    rows = spark.createDataFrame([(1, i, 1, "1 Baño", "Casa", *m) for i, m in enumerate(made)],
                                 "page_id bigint, row_no int, col_no int, rooms string, type1 string, link string, title string, location string, price string")
    assert_same_rows(properties.same_property(rows).collect(), [
        ("a", "a", 3, 5, 9), ("b", "a", 3, 5, 9), ("c", "a", 3, 5, 9), ("d", "d", 1, None, None), ("e", "e", 1, 1, 1), ("f", "f", 1, 2, 2)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_recleaned_files(spark, folder, tmp_path):
    d = table_dir(folder)
    got = exports.reclean_exports_job(spark, d, str(tmp_path)).collect()
    saved = {(r.file_id, r.record_no): r for r in exports.union_export_layouts(spark, d).collect()}
    assert len(got) == len(saved)
    derived = ("type", "broker", "bedrooms", "bathrooms", "neighborhood", "city")
    for r in got:
        old = saved[r.file_id, r.record_no]
        assert all(r[c] == old[c] for c in ("title", "rooms", "price", "location", "link"))
        assert r.neighborhood == (old.location or "").split(",")[0].strip()
        assert r.changed == any((None if r[c] == "" else r[c]) != (None if old[c] == "" else old[c]) for c in derived)
    assert {r.changed for r in got} == {True, False}
    for file_id in {r.file_id for r in got}:
        text = "".join(p.read_bytes().decode() for p in sorted(tmp_path.glob(f"csv/v=*/file_id={file_id}/*.txt")))
        lines = list(csv.reader(io.StringIO(text, newline="")))
        rows = sorted((r for r in got if r.file_id == file_id), key=lambda r: r.record_no)
        assert lines[0][:3] == ["Title", "Rooms", "Price"]
        assert lines[1:] == [["" if r[c] is None else str(r[c]) for c in exports.LISTING] for r in rows]
