"""Properties: the Spark rules equal plain-Python statements of them on generated text,
and results do not depend on partitioning."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tejado.functions import text
from tejado.operators import summary as summ

from conftest import as_rows, table_dir

# Pieces that the rules react to, including Unicode spaces and a decomposed ñ.
PIECES = [
    " ", "  ", "\t", "\n", "\xa0", " ", ",", "-", "#", "|", ">=", "$", ".", "0", "7", "12", "305",
    "lic.", "Lic.", "LIC", "lic", "ListadosOnline", "Cuartos", "cuartos", "Baños", "Banos", "Baños",
    "Casa", "Bahía", "Serena", "de", "C-", "1/2", "Llame", "+", "e",
]
texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
batches = st.lists(texts, min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def py_clean_broker(s, token=text.SITE_TOKEN):
    if s is None:
        return None
    dash = s.find("-")
    if dash >= 0:
        start = dash
        while start > 0 and s[start - 1].isspace():
            start -= 1
        end = s.find("\n", dash)
        s = s[:start] + (s[end:] if end >= 0 else "")
    s = re.sub(r"\s*#\d+", "", s)
    s = re.sub(r"\s*lic\.\s*\d+", "", s)
    return s.strip().replace(token, "").strip()


def py_rooms(s):
    m = re.search(r"(\d+)\s+Cuartos.*\|\s*(\d+)\s+Baños", s or "")
    if m and m.group(1).isascii() and m.group(2).isascii():
        return int(m.group(1)), int(m.group(2))
    return 0, 0


def py_location(s):
    parts = (s or "").split(",", 1)
    return parts[0].strip(), (parts[1].strip() if len(parts) > 1 else None)


def py_price(s):
    if s is None:
        return None
    rest = s.replace("$", "").replace(",", "").strip()
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", rest):
        return None
    value = Decimal(rest).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 16 else None


def py_clean_type(s):
    return None if s is None else re.sub(r"^,\s*", "", s, count=1)


def spark_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    beds, baths = text.parse_rooms("v")
    hood, city = text.split_location("v")
    rows = df.select(
        "i", text.clean_broker("v").alias("broker"), beds.alias("beds"), baths.alias("baths"),
        hood.alias("hood"), city.alias("city"), text.parse_price("v").alias("price"),
        text.clean_type("v").alias("type"),
    ).orderBy("i").collect()
    return rows


@SETTINGS
@given(batches)
def test_rules_equal_their_python_statement(spark, values):
    for v, r in zip(values, spark_rules(spark, values)):
        assert r["broker"] == py_clean_broker(v), repr(v)
        assert (r["beds"], r["baths"]) == py_rooms(v), repr(v)
        assert (r["hood"], r["city"]) == py_location(v), repr(v)
        assert r["price"] == py_price(v), repr(v)
        assert r["type"] == py_clean_type(v), repr(v)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(min_value=1, max_value=37))
def test_summary_does_not_depend_on_partitioning(spark, parts):
    cards = spark.read.parquet(f"{table_dir('odd')}/scraped_cards.parquet")
    base = summ.city_summary(summ.card_listings(cards)).collect()
    shuffled = cards.repartition(parts, F.rand(parts))
    assert as_rows(summ.city_summary(summ.card_listings(shuffled)).collect()) == as_rows(base)


def test_counts_add_up(spark):
    cards = spark.read.parquet(f"{table_dir('odd')}/scraped_cards.parquet")
    listings = summ.card_listings(cards)
    total = summ.city_summary(listings).agg(F.sum("properties_sold")).first()[0]
    assert total == summ.with_city(listings).count()
