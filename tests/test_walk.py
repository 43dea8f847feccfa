"""Page walks against a plain Python walk, on made-up chains and on the stored pages."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tejado.operators import crawl
from tejado.plans import crawls

from conftest import table_dir

FACTS = T.StructType([
    T.StructField("crawl_id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("next_url", T.StringType()),
])


def brute_walk(facts, max_pages=None):
    """Reference walk: (visited rows, end rows) from a list of fact tuples."""
    by_crawl = {}
    for cid, pid, url, at, nxt in facts:
        by_crawl.setdefault(cid, []).append((at, pid, url, nxt))
    visited, ends = [], []
    for cid, pages in by_crawl.items():
        pages.sort()
        by_url = {}
        for at, pid, url, nxt in sorted(pages, key=lambda p: p[1]):
            by_url.setdefault(url, pid)
        nxt_of = {pid: nxt for _, pid, _, nxt in pages}
        path = [pages[0][1]]
        while True:
            n = nxt_of[path[-1]]
            if max_pages is not None and len(path) >= max_pages:
                reason = crawl.LAST_PAGE if n is None else crawl.LIMIT
                break
            if n is None:
                reason = crawl.LAST_PAGE
                break
            target = by_url.get(n)
            if target is None:
                reason = crawl.MISSING_PAGE
                break
            if target in path:
                reason = crawl.CYCLE
                break
            path.append(target)
        visited += [(cid, i + 1, p) for i, p in enumerate(path)]
        ends.append((cid, len(path), reason))
    return sorted(visited), sorted(ends)


T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(m):
    return T0 + dt.timedelta(minutes=m)


# Made-up crawls: a normal chain, a cycle, a missing page, a self-link, unreached pages,
# a start found by fetch time (not page id), equal fetch times, and a single page.
MADE_UP = [
    (1, 10, "u1", at(0), "u2"), (1, 11, "u2", at(1), "u3"), (1, 12, "u3", at(2), "u4"),
    (1, 13, "u4", at(3), "u5"), (1, 14, "u5", at(4), None),
    (2, 20, "a", at(0), "b"), (2, 21, "b", at(1), "a"),
    (3, 30, "x", at(0), "gone"), (3, 31, "y", at(1), None),
    (4, 40, "s", at(0), "s"),
    (5, 51, "p", at(5), "q"), (5, 50, "q", at(9), None), (5, 52, "r", at(1), "p"),
    (6, 61, "m", at(0), None), (6, 60, "n", at(0), "m"),
    (7, 70, "only", at(0), None),
    (8, 80, "c1", at(0), "c2"), (8, 81, "c2", at(1), "c3"), (8, 82, "c3", at(2), "c1"),
]


@pytest.mark.parametrize("limit", [None, 1, 2, 3])
def test_walk_matches_brute_force(spark, limit):
    facts = spark.createDataFrame(MADE_UP, FACTS)
    visited, ends = crawl.walk(facts, limit)
    exp_v, exp_e = brute_walk(MADE_UP, limit)
    assert sorted(tuple(r) for r in visited.collect()) == exp_v
    assert sorted(tuple(r) for r in ends.collect()) == exp_e


@pytest.mark.parametrize("chunk", [1, 2, 3])
def test_unbounded_walk_across_chunk_boundaries(spark, chunk):
    facts = spark.createDataFrame(MADE_UP, FACTS)
    visited, ends = crawl._walk_to_end(facts, chunk)
    exp_v, exp_e = brute_walk(MADE_UP)
    assert sorted(tuple(r) for r in visited.collect()) == exp_v
    assert sorted(tuple(r) for r in ends.collect()) == exp_e


def test_walks_over_stored_pages(spark):
    parsed = crawls.parsed_pages(spark, table_dir("sf0.1"))
    facts = [tuple(r) for r in parsed.select("crawl_id", "page_id", "url", "fetched_at", "next_url").collect()]
    for limit in (3, None):
        visited, ends = crawls.walk(parsed, limit)
        exp_v, exp_e = brute_walk(facts, limit)
        assert sorted(tuple(r) for r in visited.collect()) == exp_v
        assert sorted(tuple(r) for r in ends.collect()) == exp_e


def test_broken_page_chains(spark):
    d = table_dir("sf0.1")
    parsed = crawls.parsed_pages(spark, d)
    facts = [tuple(r) for r in parsed.select("crawl_id", "page_id", "url", "fetched_at", "next_url").collect()]
    _, ends = brute_walk(facts)
    stored = {}
    for f in facts:
        stored[f[0]] = stored.get(f[0], 0) + 1
    expected = sorted(
        (cid, reason, n, stored[cid] - n) for cid, n, reason in ends
        if reason != crawl.LAST_PAGE or stored[cid] - n > 0
    )
    got = sorted(tuple(r) for r in crawls.broken_page_chains(spark, d).collect())
    assert got == expected and got


def test_crawl_run_report_covers_every_run(spark):
    d = table_dir("sf0.01")
    report = crawls.crawl_run_report(spark, d)
    runs = spark.read.parquet(f"{d}/crawl_runs.parquet")
    assert report.count() == runs.count()
    bad = report.where("(pages_walked = 0) <> (stop_reason = 'no_pages') OR cards_kept > cards_found")
    assert bad.count() == 0
    jobs = crawls.listings_final_job(spark, d)
    kept_total = report.agg({"cards_kept": "sum"}).first()[0]
    assert kept_total == jobs.count()


def test_paired_job_against_first_pages(spark):
    d = table_dir("sf0.01")
    parsed = crawls.parsed_pages(spark, d)
    facts = [tuple(r) for r in parsed.select("crawl_id", "page_id", "url", "fetched_at", "next_url").collect()]
    firsts = {cid: pid for cid, seq, pid in brute_walk(facts, 1)[0]}
    cards_by_page = {r["page_id"]: r["cards"] for r in parsed.select("page_id", "cards").collect()}
    required = ("title", "rooms", "price", "type1", "location", "link")
    ok = {cid for cid, pid in firsts.items()
          if len(cards_by_page[pid]) == 30 and all(all(c[f] is not None for f in required) for c in cards_by_page[pid])}
    out = crawls.run_paired_job(spark, d)
    assert {r["crawl_id"] for r in out.listings.collect()} == ok
    assert out.listings.count() == 30 * len(ok)
    assert {r["crawl_id"] for r in out.failed_crawls.collect()} == set(firsts) - ok


def test_crawl_run_report_matches_brute_force(spark):
    d = table_dir("sf0.1")
    parsed = crawls.parsed_pages(spark, d)
    facts = [tuple(r) for r in parsed.select("crawl_id", "page_id", "url", "fetched_at", "next_url").collect()]
    cards_by_page = {r["page_id"]: r["cards"] for r in parsed.select("page_id", "cards").collect()}
    visited, ends = brute_walk(facts, 3)
    required = ("title", "rooms", "price", "type1", "location", "link")
    found, kept = {}, {}
    for cid, _, pid in visited:
        cs = cards_by_page[pid]
        found[cid] = found.get(cid, 0) + len(cs)
        kept[cid] = kept.get(cid, 0) + sum(all(c[f] is not None for f in required) for c in cs)
    end_of = {cid: (n, reason) for cid, n, reason in ends}
    runs = [r["crawl_id"] for r in spark.read.parquet(f"{d}/crawl_runs.parquet").collect()]
    expected = [
        (cid, *(end_of.get(cid) or (0, crawl.NO_PAGES)), found.get(cid, 0), kept.get(cid, 0)) for cid in runs
    ]
    got = [tuple(r) for r in crawls.crawl_run_report(spark, d).collect()]
    assert sorted(got) == sorted(expected)
