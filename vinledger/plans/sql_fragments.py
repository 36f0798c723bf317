"""Common table expressions for the reference SQL of the jobs (DuckDB dialect).

The reference SQL restates what each job returns over the input tables,
registered as views named ``log_files``, ``skus``, ``market_prices`` and
``watchlist``.  It builds the stitched log as one string, which is fine for
checking results on small tables but is not how the jobs run.
"""

# Unicode White_Space, as an RE2 character class body.
WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# A record header (RE2): Unicode digits, time, type, separator.
HDR = (r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2} \p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2} \| "
       r"(?:ORDER|RESULT|TRANSACTION|RESPONSE) \|")

# Files in order, stitched, cut into records, split into fields.
ENTRY_CTES = rf"""
files AS (
    SELECT CAST(regexp_extract(file_name, 'log_(\d+)\.txt', 1) AS DECIMAL(38,0)) AS file_no,
           file_name,
           regexp_replace(body, '\r\n?', chr(10), 'g') AS text
    FROM log_files),
nonempty AS (
    SELECT file_no, file_name, text,
           lag(text) OVER (ORDER BY file_no, file_name) AS prev
    FROM files WHERE length(text) > 0),
stitched AS (
    SELECT string_agg(CASE WHEN prev IS NULL OR suffix(prev, chr(10)) THEN chr(10) ELSE '' END
                      || text, '' ORDER BY file_no, file_name) AS t
    FROM nonempty),
pieces AS (
    SELECT unnest(string_split(
               regexp_replace(t, '\n({HDR})', chr(10) || chr(57344) || '\1', 'g'),
               chr(57344))) AS piece
    FROM stitched),
records AS (
    SELECT replace(regexp_replace(piece, '^[{WS}]+|[{WS}]+$', '', 'g'), chr(10), ' ') AS record
    FROM pieces
    WHERE regexp_matches(piece, '^{HDR}')),
split AS (
    SELECT record,
           regexp_matches(record, '(?s)^(.*?) \| (.*?) \| (.*?) \| (.*)$') AS ok,
           regexp_extract(record, '(?s)^(.*?) \| (.*?) \| (.*?) \| (.*)$',
                          ['ts', 'message_type', 'trace_id', 'details']) AS p
    FROM records),
entries AS (
    SELECT TRY_CAST(p.ts AS TIMESTAMP) AS timestamp, p.message_type, p.trace_id, p.details
    FROM split WHERE ok)"""

ORDER_RE = rf"(buy|sell)[{WS}]+([^{WS}]+)[{WS}]+(\p{{Nd}}+)"

ORDER_CTES = ENTRY_CTES + rf""",
order_rows AS (
    SELECT *, regexp_extract(details, '{ORDER_RE}', ['action', 'sku', 'q']) AS m
    FROM entries
    WHERE message_type = 'ORDER' AND regexp_matches(details, '{ORDER_RE}')),
orders AS (
    SELECT timestamp, message_type, trace_id, details, m.action AS action, m.sku AS sku,
           CASE WHEN m.action = 'buy' THEN -CAST(m.q AS BIGINT) ELSE CAST(m.q AS BIGINT) END
               AS quantity
    FROM order_rows),
transactions AS (
    SELECT * FROM entries WHERE message_type = 'TRANSACTION'),
trades AS (
    SELECT o.timestamp, o.message_type, o.trace_id, o.details, o.action, o.sku, o.quantity,
           t.details AS transaction_amount
    FROM orders o JOIN transactions t ON o.trace_id = t.trace_id)"""

CATALOG_CTE = """
catalog AS (
    SELECT id, code AS sku,
           product_category.id AS product_category_id,
           product_category.name AS product_category_name,
           region.id AS region_id, region.name AS region_name,
           region.country.id AS country_id, region.country.name AS country_name,
           sub_varietal.id AS sub_varietal_id, sub_varietal.name AS sub_varietal_name,
           brand.id AS brand_id, brand.name AS brand_name,
           attribute_json.abv AS abv, attribute_json.bottle_ml AS bottle_ml,
           attribute_json.year AS year, attribute_json.age AS age,
           attribute_json.grape_variety AS grape_variety,
           attribute_json.grain_variety AS grain_variety,
           attribute_json.blend AS blend, attribute_json.barrel_type AS barrel_type
    FROM skus)"""

QUOTE_CTES = r"""
quotes AS (
    SELECT quote_id, timestamp,
           CASE WHEN isnan(price_usd) THEN NULL ELSE price_usd END AS price_usd,
           venue, received_at,
           CASE WHEN regexp_matches(quote_id, '^(.*?)-\d+$')
                THEN regexp_extract(quote_id, '^(.*?)-\d+$', 1) END AS sku
    FROM market_prices),
best_quotes AS (
    SELECT sku, timestamp, quote_id, price_usd,
           count(*) OVER (PARTITION BY sku, timestamp) AS n_rows,
           row_number() OVER (PARTITION BY sku, timestamp
                              ORDER BY quote_id DESC, price_usd DESC NULLS LAST) AS rn
    FROM quotes WHERE sku IS NOT NULL AND timestamp IS NOT NULL),
dedup AS (
    SELECT sku, timestamp, quote_id, price_usd, n_rows FROM best_quotes WHERE rn = 1)"""

LEDGER_CTES = ORDER_CTES + "," + CATALOG_CTE + "," + QUOTE_CTES + """,
priced AS (
    SELECT t.*, q.timestamp AS price_time, q.price_usd AS market_price
    FROM (SELECT * FROM trades WHERE timestamp IS NOT NULL) t
    ASOF LEFT JOIN dedup q ON t.sku = q.sku AND t.timestamp >= q.timestamp),
ledger AS (
    SELECT p.timestamp, p.message_type, p.trace_id, p.action, p.sku, p.quantity,
           c.product_category_id, c.product_category_name, c.region_id, c.region_name,
           c.country_id, c.country_name, c.sub_varietal_id, c.sub_varietal_name,
           c.brand_id, c.brand_name, c.abv, c.bottle_ml,
           CAST(year(p.timestamp) AS INTEGER) AS year, c.age, c.grape_variety,
           c.grain_variety, c.blend, c.barrel_type, p.price_time, p.market_price,
           p.quantity * p.market_price AS transaction_value,
           CAST(year(p.timestamp) AS VARCHAR) || 'Q' || CAST(quarter(p.timestamp) AS VARCHAR)
               AS quarter,
           CAST(weekofyear(p.timestamp) AS INTEGER) AS week
    FROM priced p LEFT JOIN catalog c ON p.sku = c.sku)"""


def money_sum(expr: str) -> str:
    """Order-independent sum of doubles, 0.0 when all are NULL."""
    return f"coalesce(CAST(sum(CAST({expr} AS DECIMAL(38,6))) AS DOUBLE), 0.0)"
