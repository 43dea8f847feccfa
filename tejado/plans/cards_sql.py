"""DuckDB reference SQL for the card-table jobs in :mod:`tejado.plans.cards`.

Each constant states, over the stored tables registered as views under their
names, what one job returns. Tests run both and compare. Unicode whitespace is
spelled out as a class because DuckDB's ``\\s`` is ASCII-only.
"""

# Unicode whitespace (the White_Space property) in DuckDB's regex syntax.
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


UNIQUE_CARDS = "SELECT DISTINCT ON (page_id, row_no, col_no) * FROM scraped_cards"
COMPLETE = (
    "title IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL AND type1 IS NOT NULL "
    "AND location IS NOT NULL AND link IS NOT NULL"
)
CLEAN_TYPE = f"regexp_replace(type1, '^,{WS}*', '')"
COMBINED_TYPE = "CASE WHEN type2 IS NOT NULL AND col_no = 2 THEN type1 || ' ' || type2 ELSE type1 END"
ASSIGNED_BROKER = (
    "CASE WHEN coalesce(strpos(link, 'MultipleSellers') > 0, false) THEN 'Multiple Sellers' "
    "WHEN broker_alt IS NOT NULL THEN broker_alt ELSE 'No Broker' END"
)


def clean_broker_expr(expr: str, token: str = "ListadosOnline") -> str:
    s = f"regexp_replace({expr}, '(?s)^(.*?){WS}*-[^\\n]*', '\\1')"
    s = f"regexp_replace({s}, '{WS}*#\\p{{Nd}}+', '', 'g')"
    s = f"regexp_replace({s}, '{WS}*lic\\.{WS}*\\p{{Nd}}+', '', 'g')"
    s = _strip(s)
    return _strip(f"replace({s}, '{token}', '')")


ROOMS_RE = f"(\\p{{Nd}}+){WS}+Cuartos.*\\|{WS}*(\\p{{Nd}}+){WS}+Baños"


def rooms_exprs(expr: str = "rooms") -> tuple[str, str]:
    b = f"TRY_CAST(regexp_extract({expr}, '{ROOMS_RE}', 1) AS INTEGER)"
    c = f"TRY_CAST(regexp_extract({expr}, '{ROOMS_RE}', 2) AS INTEGER)"
    known = f"({b} IS NOT NULL AND {c} IS NOT NULL)"
    return f"CASE WHEN {known} THEN {b} ELSE 0 END", f"CASE WHEN {known} THEN {c} ELSE 0 END"


def location_exprs(expr: str = "location") -> tuple[str, str]:
    loc = f"coalesce({expr}, '')"
    pos = f"strpos({loc}, ',')"
    hood = _strip(f"CASE WHEN {pos} > 0 THEN substr({loc}, 1, {pos} - 1) ELSE {loc} END")
    city = f"CASE WHEN {pos} > 0 THEN {_strip(f'substr({loc}, {pos} + 1)')} END"
    return hood, city


def price_expr(expr: str = "price") -> str:
    rest = _strip(f"replace(replace({expr}, '$', ''), ',', '')")
    return f"CASE WHEN regexp_full_match({rest}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({rest} AS DECIMAL(18,2)) END"


BEDROOMS, BATHROOMS = rooms_exprs()
NEIGHBORHOOD, CITY = location_exprs()
PRICE_USD = price_expr()

LISTINGS = f"""
WITH u AS ({UNIQUE_CARDS}),
listings AS (
  SELECT *, {CITY} AS city, {PRICE_USD} AS price_usd FROM u WHERE {COMPLETE}
)"""

SUMMARY = f"""{LISTINGS},
summary AS (
  SELECT city, count(*) AS properties_sold,
         CAST(sum(price_usd) AS DOUBLE) / count(price_usd) AS average_price
  FROM listings WHERE city IS NOT NULL AND city <> '' GROUP BY city
)"""

SLOT = "page_id, row_no, col_no"

DROP_INCOMPLETE_CARDS_SQL = f"""
SELECT crawl_id, page_id, page_no, row_no, col_no, title, rooms, price, type1, type2, location, link, broker_alt
FROM ({UNIQUE_CARDS}) WHERE {COMPLETE}"""

ASSIGN_BROKER_SQL = f"SELECT {SLOT}, {ASSIGNED_BROKER} AS broker FROM ({UNIQUE_CARDS})"

CLEAN_BROKER_SQL = f"SELECT {SLOT}, {clean_broker_expr('broker_alt')} AS broker_clean FROM ({UNIQUE_CARDS})"

CLEAN_TYPE_SQL = f"SELECT {SLOT}, {CLEAN_TYPE} AS type_clean FROM ({UNIQUE_CARDS})"

COMBINE_TYPES_SQL = f"SELECT {SLOT}, {COMBINED_TYPE} AS type FROM ({UNIQUE_CARDS})"

COMBINE_TYPES_BOTH_SQL = f"""
SELECT {SLOT}, t AS type, regexp_replace(t, '^,{WS}*', '') AS type_clean
FROM (SELECT *, CASE WHEN type2 IS NOT NULL THEN type1 || ' ' || type2 ELSE type1 END AS t FROM ({UNIQUE_CARDS}))"""

PAIRED_FALLBACK_SQL = f"""
WITH u AS ({UNIQUE_CARDS}),
w AS (
  SELECT *, count(*) OVER g AS n, count(type2) OVER g AS n_type2, count(broker_alt) OVER g AS n_logo
  FROM u WINDOW g AS (PARTITION BY page_id, row_no)
)
SELECT {SLOT},
  CASE WHEN n = 2 AND n_type2 = 2 THEN type1 || ' ' || type2 ELSE type1 END AS type,
  CASE WHEN n = 2 AND n_logo = 2 THEN broker_alt ELSE 'No Broker' END AS broker
FROM w"""

PARSE_PRICE_SQL = f"SELECT {SLOT}, {PRICE_USD} AS price_usd FROM ({UNIQUE_CARDS})"

PARSE_ROOMS_SQL = f"SELECT {SLOT}, {BEDROOMS} AS bedrooms, {BATHROOMS} AS bathrooms FROM ({UNIQUE_CARDS})"

SPLIT_LOCATION_SQL = f"SELECT {SLOT}, {NEIGHBORHOOD} AS neighborhood, {CITY} AS city FROM ({UNIQUE_CARDS})"

REQUIRE_COMPLETE_CARDS_SQL = f"""
SELECT page_id, min(crawl_id) AS crawl_id,
  count(*) FILTER (WHERE row_no BETWEEN 1 AND 15 AND col_no BETWEEN 1 AND 2 AND {COMPLETE}) = 30 AS complete,
  CAST(30 - count(*) FILTER (WHERE row_no BETWEEN 1 AND 15 AND col_no BETWEEN 1 AND 2 AND {COMPLETE}) AS INTEGER)
    AS bad_slots
FROM ({UNIQUE_CARDS}) GROUP BY page_id"""

COUNT_BY_CITY_SQL = f"{SUMMARY} SELECT city, properties_sold FROM summary"

AVG_PRICE_BY_CITY_SQL = f"{SUMMARY} SELECT city, average_price FROM summary"

CITY_SUMMARY_SQL = f"{SUMMARY} SELECT city, properties_sold, average_price FROM summary"

SORT_SUMMARY_SQL = f"""{SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS seq_no, city, properties_sold, average_price
FROM summary"""

CHART_LISTING_COUNTS_SQL = f"""{SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS seq_no, city, properties_sold FROM summary"""

CHART_AVERAGE_PRICES_SQL = f"""{SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY city) AS INTEGER) AS seq_no, city, average_price FROM summary"""

CITY_SUMMARY_BY_CRAWL_SQL = f"""{LISTINGS}
SELECT crawl_id, city, count(*) AS properties_sold,
       CAST(sum(price_usd) AS DOUBLE) / count(price_usd) AS average_price
FROM listings WHERE city IS NOT NULL AND city <> '' GROUP BY crawl_id, city"""

TOP_CITIES_BY_LISTINGS_SQL = f"""{SUMMARY}
SELECT CAST(row_number() OVER (ORDER BY properties_sold DESC, city) AS INTEGER) AS top_no,
       city, properties_sold, average_price
FROM summary ORDER BY properties_sold DESC, city LIMIT 10"""

INCOMPLETE_CARD_COUNTS_SQL = f"""
SELECT crawl_id, count(*) AS cards, count(*) FILTER (WHERE {COMPLETE}) AS kept,
       count(*) - count(*) FILTER (WHERE {COMPLETE}) AS dropped,
       count(*) FILTER (WHERE title IS NULL) AS no_title, count(*) FILTER (WHERE link IS NULL) AS no_link
FROM ({UNIQUE_CARDS}) GROUP BY crawl_id"""

REPEATED_LINKS_SQL = f"""
SELECT crawl_id, link, count(*) AS occurrences, count(DISTINCT page_id) AS pages
FROM ({UNIQUE_CARDS}) WHERE {COMPLETE} GROUP BY crawl_id, link HAVING count(*) >= 2"""

LISTING_ORDER_SQL = f"""
SELECT crawl_id, page_id, row_no, col_no,
       row_number() OVER (PARTITION BY crawl_id ORDER BY page_no, page_id, row_no, col_no) AS seq_no
FROM ({UNIQUE_CARDS}) WHERE {COMPLETE}"""

UNPARSED_PRICES_SQL = f"""{LISTINGS}
SELECT {SLOT}, price, link, city FROM listings
WHERE {_strip('price')} <> '' AND price_usd IS NULL"""

CARDS_TO_CLEAN_LISTINGS_SQL = f"""
SELECT crawl_id, page_id, page_no, row_no, col_no, title, rooms, price,
  regexp_replace({COMBINED_TYPE}, '^,{WS}*', '') AS type, location, link,
  {clean_broker_expr(ASSIGNED_BROKER)} AS broker,
  {BEDROOMS} AS bedrooms, {BATHROOMS} AS bathrooms, {NEIGHBORHOOD} AS neighborhood, {CITY} AS city
FROM ({UNIQUE_CARDS}) WHERE {COMPLETE}"""

DEFAULT_BROKER_SQL = f"SELECT {SLOT}, coalesce(broker_alt, 'No Broker') AS broker FROM ({UNIQUE_CARDS})"

FLAG_MULTIPLE_SELLERS_SQL = f"""
SELECT {SLOT}, link, coalesce(strpos(link, 'MultipleSellers') > 0, false) AS multiple_sellers
FROM ({UNIQUE_CARDS})"""

BROKER_CUT_SUFFIX_SQL = f"""
SELECT {SLOT}, regexp_replace(broker_alt, '(?s)^(.*?){WS}*-[^\\n]*', '\\1') AS broker FROM ({UNIQUE_CARDS})"""

BROKER_DROP_NUMBER_SQL = f"""
SELECT {SLOT}, regexp_replace(broker_alt, '{WS}*#\\p{{Nd}}+', '', 'g') AS broker FROM ({UNIQUE_CARDS})"""

BROKER_DROP_LICENSE_SQL = f"""
SELECT {SLOT}, regexp_replace(broker_alt, '{WS}*lic\\.{WS}*\\p{{Nd}}+', '', 'g') AS broker FROM ({UNIQUE_CARDS})"""

BROKER_DROP_SITE_NAME_SQL = f"""
SELECT {SLOT}, {_strip("replace(broker_alt, 'ListadosOnline', '')")} AS broker FROM ({UNIQUE_CARDS})"""

FILL_LOCATION_SQL = f"SELECT {SLOT}, coalesce(location, '') AS location FROM ({UNIQUE_CARDS})"

_B = f"TRY_CAST(regexp_extract(rooms, '{ROOMS_RE}', 1) AS INTEGER)"
_C = f"TRY_CAST(regexp_extract(rooms, '{ROOMS_RE}', 2) AS INTEGER)"
FILL_ROOM_COUNTS_SQL = f"""
SELECT {SLOT},
  CASE WHEN {_B} IS NOT NULL AND {_C} IS NOT NULL THEN {_B} END AS bedrooms_read,
  CASE WHEN {_B} IS NOT NULL AND {_C} IS NOT NULL THEN {_C} END AS bathrooms_read,
  {BEDROOMS} AS bedrooms, {BATHROOMS} AS bathrooms
FROM ({UNIQUE_CARDS})"""

STRIP_TEXT_SQL = f"SELECT {SLOT}, {_strip('broker_alt')} AS broker, {_strip('location')} AS location FROM ({UNIQUE_CARDS})"

DROP_NULL_CITY_SQL = f"{LISTINGS} SELECT {SLOT}, city FROM listings WHERE city IS NOT NULL AND city <> ''"

NEW_LISTINGS_SQL = f"""
SELECT c.link, timezone('UTC', k.ingested_at) AS first_ingested, c.crawl_id, c.page_id, c.row_no, c.col_no, c.title, c.price,
       c.type, c.broker, c.bedrooms, c.bathrooms, c.neighborhood, c.city
FROM ({CARDS_TO_CLEAN_LISTINGS_SQL}) c JOIN ({UNIQUE_CARDS}) k USING (page_id, row_no, col_no)
QUALIFY row_number() OVER (PARTITION BY c.link ORDER BY k.ingested_at, c.page_id, c.row_no, c.col_no) = 1"""
