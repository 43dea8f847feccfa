"""DuckDB reference SQL for the JSON record jobs in :mod:`tejado.plans.records`."""

from tejado.plans.cards_sql import WS, clean_broker_expr, location_exprs, price_expr, rooms_exprs

KEYS = (("Title", "title"), ("Rooms", "rooms"), ("Price", "price"), ("Type", "type"),
        ("Location", "location"), ("Link", "link"), ("Broker", "broker"))
FIELDS = ", ".join(f"json_extract_string(payload, '$.{k}') AS {c}" for k, c in KEYS)

PARSED = f"""
WITH r AS (SELECT DISTINCT ON (record_id) * FROM card_records),
t AS (
  SELECT record_id, crawl_id, page_no, {FIELDS}
  FROM r WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)"""

FINAL = f"""{PARSED},
f AS (SELECT * FROM t WHERE crawl_id IN (SELECT crawl_id FROM crawl_runs WHERE profile = 'final'))"""

BEDROOMS, BATHROOMS = rooms_exprs("rooms")
NEIGHBORHOOD, CITY = location_exprs("location")
CLEAN_COLUMNS = f"""title, rooms, price, regexp_replace(type, '^,{WS}*', '') AS type, location, link,
  {clean_broker_expr('broker')} AS broker, {BEDROOMS} AS bedrooms, {BATHROOMS} AS bathrooms,
  {NEIGHBORHOOD} AS neighborhood, {CITY} AS city"""

RECORDS_TO_TABLE_SQL = f"""{PARSED}
SELECT record_id, crawl_id, page_no, title, rooms, price, type, location, link, broker FROM t"""

CLEAN_LISTINGS_SQL = f"{FINAL} SELECT record_id, {CLEAN_COLUMNS} FROM f"

RECORDS_TO_CLEAN_LISTINGS_SQL = f"{FINAL} SELECT record_id, crawl_id, page_no, {CLEAN_COLUMNS} FROM f"

CITY_SUMMARY_FROM_RECORDS_SQL = f"""{FINAL},
c AS (SELECT {CITY} AS city, {price_expr('price')} AS price_usd FROM f)
SELECT city, count(*) AS properties_sold, CAST(sum(price_usd) AS DOUBLE) / count(price_usd) AS average_price
FROM c WHERE city IS NOT NULL AND city <> '' GROUP BY city"""
