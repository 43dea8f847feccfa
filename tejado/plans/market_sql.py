"""DuckDB reference SQL for the reports in :mod:`tejado.plans.market` and :mod:`tejado.plans.refresh`."""

from tejado.plans.cards_sql import CARDS_TO_CLEAN_LISTINGS_SQL, LISTINGS, WS, price_expr
from tejado.plans.fetches_sql import HTTP_LAST_MODIFIED_SQL

PRICE_OUTLIERS_SQL = f"""{LISTINGS},
priced AS (SELECT * FROM listings WHERE city <> '' AND price_usd IS NOT NULL),
m AS (SELECT city, median(CAST(price_usd * 100 AS HUGEINT) * 2) AS twice FROM priced GROUP BY city)
SELECT page_id, row_no, col_no, link, city, price_usd, twice / 200.0 AS median_price
FROM priced JOIN m USING (city) WHERE price_usd * 2000 < twice OR price_usd * 200 > 10 * twice"""

CITY_PRICE_TREND_SQL = f"""{LISTINGS},
seen AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', scraped_at)) AS DATE) AS month FROM listings
  QUALIFY row_number() OVER (PARTITION BY month, link ORDER BY scraped_at DESC, page_id, row_no, col_no) = 1
),
months AS (
  SELECT city, month, count(*) AS listings, CAST(sum(price_usd) AS DOUBLE) / count(price_usd) AS average_price
  FROM seen WHERE city <> '' GROUP BY city, month
)
SELECT a.city, a.month, a.listings, a.average_price, a.average_price / nullif(b.average_price, 0) AS price_ratio
FROM months a LEFT JOIN months b ON b.city = a.city AND b.month + INTERVAL 1 MONTH = a.month"""

AGENCY_REPORT_SQL = f"""
WITH c AS (
  SELECT broker, city, {price_expr('price')} AS price_usd,
         regexp_replace(regexp_replace(broker, '(?s)(^|{WS})[lL][iI][cC](\\.|{WS}|$).*', ''), '^{WS}+|{WS}+$', '', 'g') AS name
  FROM ({CARDS_TO_CLEAN_LISTINGS_SQL}) WHERE broker NOT IN ('', 'No Broker', 'Multiple Sellers')
),
names AS (SELECT DISTINCT name FROM c WHERE name <> ''),
agencies AS (
  SELECT a.name, coalesce(min_by(b.name, length(b.name)), a.name) AS agency
  FROM names a LEFT JOIN names b ON ends_with(a.name, ' de ' || b.name) GROUP BY a.name
)
SELECT agency, count(DISTINCT broker) AS spellings, count(*) AS listings, count(DISTINCT nullif(city, '')) AS cities,
       CAST(sum(price_usd) AS DOUBLE) / count(price_usd) AS average_price
FROM c JOIN agencies USING (name) GROUP BY agency"""

OUTDATED_LISTINGS_SQL = f"""
WITH s AS (
  SELECT regexp_replace(link, '^http://', 'https://') AS link, max(timezone('UTC', scraped_at)) AS last_scraped
  FROM scraped_cards WHERE link IS NOT NULL GROUP BY 1
),
f AS (
  SELECT regexp_replace(d.url, '^http://', 'https://') AS link, max(m.last_modified) AS last_modified,
         max_by(struct_pack(code := status_code, at := timezone('UTC', requested_at)), struct_pack(a := requested_at, b := fetch_id)) AS newest
  FROM detail_fetches d JOIN ({HTTP_LAST_MODIFIED_SQL}) m USING (fetch_id) GROUP BY 1
)
SELECT * FROM (
  SELECT link, CASE WHEN newest.code = 404 AND newest.at > last_scraped THEN 'removed'
                    WHEN last_modified > last_scraped THEN 'changed' END AS reason, last_scraped, last_modified
  FROM s JOIN f USING (link)
) WHERE reason IS NOT NULL"""
