"""Market reports, the refresh list, the catalogue and saved pages against plain computations."""

import statistics
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F
from tejado.operators import median
from tejado.plans import refresh

from conftest import  table_dir


def at(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def test_middle_sums_equal_plain_medians(spark, tmp_path):
    rng = np.random.default_rng(3)
    groups = {f"g{i}": rng.integers(-(10 ** k), 10 ** k, n).tolist() for i, (k, n) in enumerate(
        [(2, 1), (2, 2), (3, 501), (8, 400), (12, 333), (17, 200), (1, 1000)])}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, value bigint")
    counts = rows.groupBy("g", "value").agg(F.count(F.lit(1)).alias("n"))
    got = {r.g: r.middle_sum for r in median.middle_sums(counts, "g").collect()}
    assert got == {g: sum(sorted(v)[i] for i in ((len(v) - 1) // 2, len(v) // 2)) for g, v in groups.items()}


def test_outdated_needs_a_later_time(spark):
    seen = spark.createDataFrame(
        [("http://a", at(5)), ("https://a", at(4)), ("http://b", at(5)), ("c", at(5)), ("d", at(5)), ("e", at(5)), (None, at(1))], "link string, scraped_at timestamp")
    modified = [("Last-Modified", "Fri, 06 Mar 2026 00:00:00 GMT")]
    equal = [("last-modified", "Thu, 05 Mar 2026 00:00:00 GMT")]
    fetches = spark.createDataFrame([
        (1, "https://a", at(5), 404, []), (2, "http://a", at(6), 200, modified),   # found again, but changed
        (3, "https://b", at(6), 404, equal), (4, "https://b", at(6), 200, equal),  # the higher id is the newer fetch
        (5, "c", at(5), 404, equal),                                               # asked for at the time of the last card
        (6, "d", at(7), 404, modified), (7, "x", at(9), 404, []),
    ], "fetch_id bigint, url string, requested_at timestamp, status_code int, headers array<struct<name string, value string>>")
    got = refresh.outdated_listings(seen, fetches).collect()
    assert {(r.link, r.reason) for r in got} == {("https://a", "changed"), ("d", "removed")}


def test_outdated_links_are_saved_as_text(spark, tmp_path):
    found = refresh.outdated_listings_job(spark, table_dir("sf0.01"), str(tmp_path))
    saved = spark.read.text(f"{tmp_path}/links/v=0000000001").collect()
    assert sorted(r.value for r in saved) == sorted(r.link for r in found.collect()) != []
