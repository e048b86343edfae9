"""Reference SQL for the jobs in ``jobs.py``, for DuckDB over the same tables.

Each constant states what a job returns in plain SQL over views named like the input
tables (``payloads``, ``bars``, ``quotes``, ...), with the same fixed parameters. Tests
run both and compare the rows. Decoders are written once as CTE fragments and shared.
DuckDB reads JSON and HTML with its own functions, so agreement checks the decoding
rules rather than re-running the same code.
"""

from __future__ import annotations

DEC = r"'[+-]?(\d+(\.\d*)?|\.\d+)'"
NUM_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
TRIM = r"'^[ \t\r\n]+|[ \t\r\n]+$'"


def _nan(x: str) -> str:
    """NaN test that also catches NaN read from Parquet (``isnan`` misses those there)."""
    return f"(CAST({x} AS VARCHAR) ILIKE '%nan%')"


def _jt(x: str, path: str | None = None) -> str:
    """``json_type`` that is NULL, not an error, for text that is not valid JSON."""
    safe = f"CASE WHEN json_valid({x}) THEN {x} END"
    return f"json_type({safe})" if path is None else f"json_type({safe}, '{path}')"


def _day_of_ms(x: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(CAST({x} AS DOUBLE) / 86400000) AS INTEGER))"


def _dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, {DEC}) THEN CAST({x} AS DOUBLE) END)"


def _amount(x: str) -> str:
    t = f"regexp_replace(regexp_replace({x}, '^[ \\t]+|[ \\t]+$', '', 'g'), '[,원]', '', 'g')"
    return _dec(t)


def _elements(name: str, source: str, path: str, top: str, extra: str = "") -> str:
    """CTEs ``{name}_p`` (distinct good responses) and ``{name}_e`` (elements)."""
    cond = f"{_jt('body', path)} = 'ARRAY'" if path != "$" else f"{_jt('body')} = 'ARRAY'"
    safe = "CASE WHEN json_valid(body) THEN body END"
    return f"""
{name}_p AS (
  SELECT DISTINCT fetch_id, source, series, page, request_date, fetched_at, body FROM payloads
  WHERE source = '{source}' AND status = 200 AND {_jt('body')} = '{top}'
    AND {cond} {extra}),
{name}_e AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at,
         unnest(json_extract({safe}, '{path}[*]')) AS e,
         generate_subscripts(json_extract({safe}, '{path}[*]'), 1) - 1 AS position
  FROM {name}_p)"""


KLINES = _elements("kl", "klines", "$", "ARRAY") + f""",
kl_t AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         json_extract_string(e, '$[0]') AS t0, json_extract_string(e, '$[4]') AS t4
  FROM kl_e WHERE json_type(e) = 'ARRAY' AND json_array_length(e) >= 5),
kl_all AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         {_day_of_ms('t0')} AS date,
         CAST(printf('%.4f', CAST(t4 AS DOUBLE)) AS DOUBLE) + 0.0 AS close
  FROM kl_t WHERE regexp_full_match(t0, {DEC}) AND regexp_full_match(t4, {DEC})),
kl AS (
  SELECT * FROM kl_all
  QUALIFY row_number() OVER (PARTITION BY fetch_id, date ORDER BY position) = 1)"""

MARKET_CHART = _elements("mc", "market_chart", "$.prices", "OBJECT") + f""",
mc AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         {_day_of_ms("json_extract(e, '$[0]')")} AS date,
         round_even(CAST(json_extract(e, '$[1]') AS DOUBLE) * 10000, 0) / 10000 + 0.0 AS price
  FROM mc_e
  WHERE json_type(e) = 'ARRAY' AND json_array_length(e) = 2
    AND json_type(e, '$[0]') IN {NUM_TYPES} AND json_type(e, '$[1]') IN {NUM_TYPES})"""

DAY_CANDLES = _elements("dc", "day_candles", "$", "ARRAY") + f""",
dc_t AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         json_extract_string(e, '$.candle_date_time_utc') AS d,
         CASE WHEN json_type(e, '$.trade_price') IN {NUM_TYPES}
              THEN CAST(json_extract(e, '$.trade_price') AS DOUBLE) END AS price
  FROM dc_e WHERE json_type(e) = 'OBJECT'),
dc AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         TRY_CAST(substr(d, 1, 10) AS DATE) AS date, price
  FROM dc_t
  WHERE regexp_full_match(d, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?')
    AND TRY_CAST(substr(d, 1, 10) AS DATE) IS NOT NULL AND price IS NOT NULL AND NOT {_nan('price')})"""

STOCK_SENTIMENT = _elements("ss", "stock_sentiment", "$.fear_and_greed_historical.data", "OBJECT") + f""",
ss AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         {_day_of_ms("json_extract(e, '$.x')")} AS date,
         CAST(round_even(CAST(json_extract(e, '$.y') AS DOUBLE), 0) AS INTEGER) AS score
  FROM ss_e
  WHERE json_type(e) = 'OBJECT'
    AND json_type(e, '$.x') IN {NUM_TYPES} AND json_type(e, '$.y') IN {NUM_TYPES})"""

CRYPTO_SENTIMENT = _elements("cs", "crypto_sentiment", "$.data", "OBJECT") + """,
cs_t AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         json_extract_string(e, '$.timestamp') AS ts, json_extract_string(e, '$.value') AS v,
         json_extract_string(e, '$.value_classification') AS classification
  FROM cs_e WHERE json_type(e) = 'OBJECT'),
cs AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, position,
         DATE '1970-01-01' + CAST(floor(CAST(ts AS DOUBLE) / 86400) AS INTEGER) AS date,
         TRY_CAST(v AS INTEGER) AS score, classification
  FROM cs_t
  WHERE regexp_full_match(ts, '[+-]?\\d+') AND regexp_full_match(v, '[+-]?\\d+')
    AND TRY_CAST(v AS INTEGER) IS NOT NULL)"""

_TABLE = (
    r"""'(?is)<table\b[^>]*\bclass\s*=\s*["''](?:[^"'']*\s)?rate_grid(?:\s[^"'']*)?["''][^>]*>(.*?)</table\s*>'"""
)
RATE_TABLE = f"""
fx_all AS (
  SELECT DISTINCT fetch_id, source, series, page, request_date, fetched_at, status, body
  FROM payloads WHERE source = 'fx_table'),
fx_p AS (
  SELECT *, regexp_matches(body, {_TABLE}) AS has_table,
         list_filter(
           list_transform(
             regexp_extract_all(regexp_extract(body, {_TABLE}, 1), '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1),
             lambda r: regexp_extract_all(r, '(?is)<td\\b[^>]*>(.*?)</td\\s*>', 1)),
           lambda c: len(c) >= 2) AS trs
  FROM fx_all),
fx_e AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, status, has_table,
         unnest(trs) AS cells, generate_subscripts(trs, 1) - 1 AS position
  FROM fx_p),
fx_c AS (
  SELECT *, regexp_replace(regexp_replace(cells[1], '<[^>]+>', '', 'g'), {TRIM}, '', 'g') AS d,
            regexp_replace(regexp_replace(cells[2], '<[^>]+>', '', 'g'), {TRIM}, '', 'g') AS r
  FROM fx_e),
fx_all_rows AS (
  SELECT fetch_id, source, series, page, request_date, fetched_at, status, position,
         CASE WHEN regexp_full_match(d, '\\d{{4}}\\.\\d{{1,2}}\\.\\d{{1,2}}') THEN TRY_CAST(
           split_part(d, '.', 1) || '-' || lpad(split_part(d, '.', 2), 2, '0') || '-' ||
           lpad(split_part(d, '.', 3), 2, '0') AS DATE) END AS date,
         {_amount('r')} AS rate
  FROM fx_c),
fx AS (SELECT * FROM fx_all_rows WHERE status = 200 AND date IS NOT NULL AND rate IS NOT NULL)"""

PAGES = f"""{KLINES},
{RATE_TABLE},
kl_sum AS (
  SELECT fetch_id, count(DISTINCT date) AS n, min(date) AS min_date FROM kl_all GROUP BY fetch_id),
fx_sum AS (
  SELECT fetch_id, count(*) AS n, min(date) AS min_date
  FROM fx_all_rows WHERE date IS NOT NULL AND rate IS NOT NULL GROUP BY fetch_id),
summaries AS (
  SELECT a.source, a.series, a.request_date, a.page, a.fetch_id, a.fetched_at,
         coalesce(a.status = 200 AND {_jt('a.body')} = 'ARRAY', false) AS ok,
         coalesce(s.n, 0) AS n, s.min_date, 1000 AS page_size
  FROM (SELECT DISTINCT fetch_id, source, series, page, request_date, fetched_at, status, body
        FROM payloads WHERE source = 'klines') a LEFT JOIN kl_sum s USING (fetch_id)
  UNION ALL
  SELECT a.source, a.series, a.request_date, a.page, a.fetch_id, a.fetched_at,
         coalesce(a.status = 200 AND a.has_table, false) AS ok,
         coalesce(s.n, 0) AS n, s.min_date, 10 AS page_size
  FROM fx_p a LEFT JOIN fx_sum s USING (fetch_id)),
standing AS (
  SELECT * FROM summaries
  QUALIFY row_number() OVER (PARTITION BY source, series, request_date, page
                             ORDER BY fetched_at DESC, fetch_id DESC) = 1),
flagged AS (
  SELECT *, (NOT ok OR n = 0) AS stop_before,
         coalesce(max(CAST((NOT ok OR n = 0 OR n < page_size OR min_date < DATE '2017-01-01') AS INTEGER))
           OVER (PARTITION BY source, series, request_date ORDER BY page
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stopped,
         row_number() OVER (PARTITION BY source, series, request_date ORDER BY page) AS rn
  FROM standing),
kept AS (
  SELECT source, series, request_date, page, fetch_id FROM flagged
  WHERE NOT stop_before AND stopped = 0 AND rn = page)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes)


BAR_CLOSES = f"""
bc AS (
  SELECT ticker, (ts AT TIME ZONE 'UTC')::DATE AS date, loaded_at,
         CASE WHEN {_nan('close')} THEN NULL ELSE close END AS close
  FROM bars),
bar_close AS (
  SELECT ticker, date, close FROM bc
  QUALIFY row_number() OVER (PARTITION BY ticker, date
                             ORDER BY loaded_at DESC, close DESC NULLS LAST) = 1)"""

CLOSE_BARS = BAR_CLOSES + """,
named AS (
  SELECT CASE ticker WHEN '^TCX' THEN 'nasdaq' WHEN '^BRD' THEN 'sp500' WHEN '^VLT' THEN 'volatility'
                     WHEN 'GLD=F' THEN 'gold_usd' WHEN 'KRW=X' THEN 'usd_krw' ELSE ticker END AS series,
         date, close
  FROM bar_close)"""

# --- decoders -------------------------------------------------------------------------------

DECODED_KLINES_SQL = _with(KLINES) + """
SELECT fetch_id, series, request_date, fetched_at, CAST(position AS INTEGER) AS position, date, close FROM kl"""

DECODED_MARKET_CHART_SQL = _with(MARKET_CHART) + """
SELECT fetch_id, series, request_date, fetched_at, CAST(position AS INTEGER) AS position, date, price FROM mc"""

DECODED_DAY_CANDLES_SQL = _with(DAY_CANDLES) + """
SELECT fetch_id, series, request_date, fetched_at, CAST(position AS INTEGER) AS position, date, price FROM dc"""

DECODED_STOCK_SENTIMENT_SQL = _with(STOCK_SENTIMENT) + """
SELECT fetch_id, series, fetched_at, CAST(position AS INTEGER) AS position, date, score FROM ss"""

DECODED_CRYPTO_SENTIMENT_SQL = _with(CRYPTO_SENTIMENT) + """
SELECT fetch_id, series, fetched_at, CAST(position AS INTEGER) AS position, date, score FROM cs"""

SPOT_PRICES_SQL = f"""
WITH p AS (
  SELECT DISTINCT fetch_id, source, series, request_date, fetched_at, body FROM payloads
  WHERE source IN ('spot_local', 'spot_foreign') AND status = 200 AND {_jt('body')} IS NOT NULL),
v AS (
  SELECT *, CASE
    WHEN source = 'spot_local' AND {_jt('body')} = 'ARRAY'
         AND {_jt('body', '$[0].trade_price')} IN {NUM_TYPES}
      THEN CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$[0].trade_price') AS DOUBLE)
    WHEN source = 'spot_foreign' AND {_jt('body')} = 'OBJECT'
      THEN {_dec("json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.price')")} END AS price
  FROM p)
SELECT fetch_id, source, series, request_date, fetched_at, price FROM v
WHERE price IS NOT NULL AND NOT {_nan('price')}"""

_SETTLEMENT = f"""
gs AS (
  SELECT DISTINCT fetch_id, request_date AS date, fetched_at,
         {_dec("trim(replace(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.result.output[0].end_pr'), ',', ''))")} AS krx
  FROM payloads
  WHERE source = 'gold_settlement' AND status = 200 AND trim(body) <> ''
    AND {_jt('body')} = 'OBJECT' AND {_jt('body', '$.result.output')} = 'ARRAY')"""

GOLD_SETTLEMENTS_SQL = _with(_SETTLEMENT) + "\nSELECT fetch_id, date, fetched_at, krx FROM gs WHERE krx IS NOT NULL"

RATE_TABLE_ROWS_SQL = _with(RATE_TABLE) + """
SELECT fetch_id, series, request_date, page, fetched_at, CAST(position AS INTEGER) AS position, date, rate FROM fx"""

_LABELLED = (
    r"""'(?is)<th\b[^>]*>(?:[^<]|<[^/]|</[^t]|</t[^h])*?기준 환율(?:[^<]|<[^/]|</[^t]|</t[^h])*?</th\s*>\s*<td\b[^>]*>(.*?)</td\s*>'"""
)
LABELLED_RATES_SQL = f"""
WITH p AS (
  SELECT DISTINCT fetch_id, series, request_date, fetched_at,
         regexp_replace(regexp_replace(regexp_extract(body, {_LABELLED}, 1), '<[^>]+>', '', 'g'),
                        {TRIM}, '', 'g') AS cell,
         regexp_matches(body, {_LABELLED}) AS found
  FROM payloads WHERE source = 'fx_label' AND status = 200)
SELECT fetch_id, series, request_date, fetched_at, {_amount('cell')} AS value FROM p
WHERE found AND {_amount('cell')} IS NOT NULL"""

_PX = r"""'(?is)<p\b[^>]*\bclass\s*=\s*["''](?:[^"'']*\s)?px_now(?:\s[^"'']*)?["''][^>]*>(.*?)</p\s*>'"""
PAGE_PRICES_SQL = f"""
WITH p AS (
  SELECT DISTINCT fetch_id, series, request_date, fetched_at,
         replace(regexp_extract(regexp_replace(regexp_extract(body, {_PX}, 1), '<[^>]+>', '', 'g'),
                                '[0-9,.]+', 0), ',', '') AS num
  FROM payloads WHERE source = 'gold_page' AND status = 200)
SELECT fetch_id, series, request_date, fetched_at, {_dec('num')} AS price FROM p
WHERE {_dec('num')} IS NOT NULL"""

KEPT_PAGES_SQL = _with(PAGES) + "\nSELECT source, series, request_date, CAST(page AS INTEGER) AS page, fetch_id FROM kept"

NAMED_CLOSES_SQL = _with(CLOSE_BARS) + "\nSELECT series, date, close FROM named"

_CLASSES = f"""
cls AS (
  SELECT DISTINCT fetch_id, source, series, CASE
    WHEN status IS NULL OR status <> 200 THEN 'failed'
    WHEN body IS NULL OR trim(body) IN ('', 'null', '{{}}', '[]') THEN 'empty'
    WHEN source IN ('klines', 'day_candles', 'spot_local')
         AND NOT coalesce({_jt('body')} = 'ARRAY', false) THEN 'malformed'
    WHEN source IN ('market_chart', 'spot_foreign', 'stock_sentiment', 'crypto_sentiment', 'gold_settlement')
         AND NOT coalesce({_jt('body')} = 'OBJECT', false) THEN 'malformed'
    WHEN source = 'fx_table' AND NOT regexp_matches(body, {_TABLE}) THEN 'malformed'
    WHEN source = 'fx_label'
         AND NOT regexp_matches(body, '(?is)<th\\b[^>]*>(?:[^<]|<[^/]|</[^t]|</t[^h])*?기준 환율') THEN 'malformed'
    WHEN source = 'gold_page' AND NOT regexp_matches(body, {_PX}) THEN 'malformed'
    WHEN source NOT IN ('klines', 'day_candles', 'spot_local', 'market_chart', 'spot_foreign',
                        'stock_sentiment', 'crypto_sentiment', 'gold_settlement', 'fx_table',
                        'fx_label', 'gold_page') THEN 'malformed'
    ELSE 'ok' END AS class
  FROM payloads)"""

PAYLOAD_CLASS_COUNTS_SQL = _with(_CLASSES) + """
SELECT source, series, count(*) AS total, count(*) FILTER (WHERE class = 'ok') AS ok,
       count(*) FILTER (WHERE class = 'failed') AS failed, count(*) FILTER (WHERE class = 'empty') AS empty,
       count(*) FILTER (WHERE class = 'malformed') AS malformed
FROM cls GROUP BY source, series"""


def _newest(partition: str) -> str:
    return (f"QUALIFY row_number() OVER (PARTITION BY {partition} "
            f"ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1")


def _band(score: str, field: int = 0) -> str:
    """English label (0), Korean label (1) or colour (2) of a score's sentiment band."""
    bands = [(24, ("Extreme Fear", "극도의 공포", "#dc2626")), (44, ("Fear", "공포", "#ea580c")),
             (55, ("Neutral", "중립", "#ca8a04")), (75, ("Greed", "탐욕", "#16a34a"))]
    whens = " ".join(f"WHEN {score} <= {b} THEN '{v[field]}'" for b, v in bands)
    last = ("Extreme Greed", "극도의 탐욕", "#15803d")[field]
    return f"(CASE WHEN {score} IS NULL THEN NULL {whens} ELSE '{last}' END)"


RUN_DATE = "DATE '2026-12-30'"
GOLD_SPOT_DATE = "DATE '2024-12-15'"
START = "DATE '2017-01-01'"

# --- histories --------------------------------------------------------------------------------

FX_HISTORY = f"""
fx_history AS (
  SELECT date, rate AS usd_krw_rate FROM fx
  WHERE fetch_id IN (SELECT fetch_id FROM kept WHERE source = 'fx_table')
  {_newest('date')})"""

GOLD_HISTORY = _SETTLEMENT + """,
gold_history AS (
  SELECT date, krx FROM gs WHERE krx IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

COIN_PRICES = f"""
sym AS (SELECT DISTINCT asset, symbol FROM asset_symbols WHERE exchange = 'spot_usdt'),
kl_daily AS (
  SELECT series, date, close FROM kl
  WHERE fetch_id IN (SELECT fetch_id FROM kept WHERE source = 'klines')
  {_newest('series, date')}),
coin_primary AS (
  SELECT s.asset, d.date, d.close AS price, 'klines' AS source
  FROM kl_daily d JOIN sym s ON d.series = s.symbol),
mc_daily AS (SELECT series AS asset, date, price FROM mc {_newest('series, date')}),
coin_prices AS (
  SELECT * FROM coin_primary
  UNION ALL
  SELECT asset, date, price, 'market_chart' AS source FROM mc_daily
  WHERE asset NOT IN (SELECT asset FROM coin_primary))"""

CRYPTO_DAILY = f"""
crypto_daily AS (SELECT date, score, classification FROM cs {_newest('date')})"""

STOCK_DAILY = f"""
stock_daily AS (SELECT date, score FROM ss {_newest('date')})"""

FX_RATE_HISTORY_SQL = _with(PAGES, FX_HISTORY) + "\nSELECT date, usd_krw_rate FROM fx_history"
GOLD_LOCAL_HISTORY_SQL = _with(GOLD_HISTORY) + "\nSELECT date, krx FROM gold_history"
COIN_PRICE_HISTORY_SQL = _with(PAGES, MARKET_CHART, COIN_PRICES) + "\nSELECT asset, date, price, source FROM coin_prices"
CRYPTO_SENTIMENT_TABLE_SQL = _with(CRYPTO_SENTIMENT, CRYPTO_DAILY) + """
SELECT date, score AS fear_greed_value, classification FROM crypto_daily"""

# --- panels -----------------------------------------------------------------------------------

STOCK_PANEL = f"""
idx AS (SELECT ticker, date, close FROM bar_close
        WHERE ticker IN ('^TCX', '^BRD') AND date >= {START}),
stock_score AS (SELECT date, score FROM stock_daily WHERE date >= {START}),
stock_dates AS (SELECT date FROM idx UNION SELECT date FROM stock_score),
stock_panel AS (
  SELECT d.date, n.close AS nasdaq, s.close AS sp500, sc.score AS fear_greed
  FROM stock_dates d
  LEFT JOIN idx n ON n.date = d.date AND n.ticker = '^TCX'
  LEFT JOIN idx s ON s.date = d.date AND s.ticker = '^BRD'
  LEFT JOIN stock_score sc ON sc.date = d.date)"""

COIN_PANEL = """
panel_prices AS (
  SELECT * FROM coin_prices WHERE asset IN ('axc-coin', 'brn-chain', 'cyl-network', 'dmt-token')),
coin_dates AS (SELECT date FROM panel_prices UNION SELECT date FROM crypto_daily),
coin_panel AS (
  SELECT d.date, c.score AS crypto_fear_greed,
         max(p.price) FILTER (WHERE p.asset = 'axc-coin') AS axc,
         max(p.price) FILTER (WHERE p.asset = 'brn-chain') AS brn,
         max(p.price) FILTER (WHERE p.asset = 'cyl-network') AS cyl,
         max(p.price) FILTER (WHERE p.asset = 'dmt-token') AS dmt
  FROM coin_dates d LEFT JOIN crypto_daily c ON c.date = d.date
  LEFT JOIN panel_prices p ON p.date = d.date
  GROUP BY d.date, c.score)"""

VOLATILITY = f"""
vol_stored AS (SELECT date, value AS close_price, written_at FROM stored_closes WHERE series = '^VLT'),
vol_in AS (
  SELECT date, round_even(close * 100, 0) / 100 + 0.0 AS close_price FROM bar_close
  WHERE ticker = '^VLT' AND close IS NOT NULL
    AND ((SELECT count(*) FROM vol_stored) = 0
         OR date BETWEEN {RUN_DATE} - 7 AND {RUN_DATE})),
vol_old AS (
  SELECT date, close_price FROM vol_stored
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY written_at DESC, close_price DESC NULLS LAST) = 1),
volatility AS (
  SELECT date, close_price FROM vol_in
  UNION ALL
  SELECT date, close_price FROM vol_old WHERE date NOT IN (SELECT date FROM vol_in))"""

STOCK_PANEL_SQL = _with(BAR_CLOSES, STOCK_SENTIMENT, STOCK_DAILY, STOCK_PANEL) + "\nSELECT * FROM stock_panel"
COIN_PANEL_SQL = _with(PAGES, MARKET_CHART, CRYPTO_SENTIMENT, COIN_PRICES, CRYPTO_DAILY, COIN_PANEL) + """
SELECT date, crypto_fear_greed, axc, brn, cyl, dmt FROM coin_panel"""
VOLATILITY_REFRESH_SQL = _with(BAR_CLOSES, VOLATILITY) + "\nSELECT date, close_price FROM volatility"

# --- premiums ---------------------------------------------------------------------------------

COIN_PREMIUM = f"""
local_daily AS (SELECT date, price FROM dc WHERE series = 'KRW-AXC' {_newest('date')}),
local_n AS (SELECT * FROM local_daily ORDER BY date DESC LIMIT 200),
foreign_daily AS (SELECT date, close FROM kl WHERE series = 'AXCUSDT' {_newest('date')}),
coin_premium AS (
  SELECT l.date, l.price AS local_price_krw, f.close AS foreign_price_usd, r.close AS usd_krw_rate,
         round_even((l.price / nullif(f.close * r.close, 0) - 1) * 100 * 100, 0) / 100 + 0.0
           AS premium_percent
  FROM local_n l
  JOIN foreign_daily f ON f.date = l.date AND f.date >= (SELECT min(date) FROM local_n)
  JOIN bar_close r ON r.date = l.date AND r.ticker = 'KRW=X')"""

GOLD_PREMIUM = f"""
gold_premium AS (
  SELECT k.date, k.krx, u.close AS usd, f.usd_krw_rate,
         round_even((k.krx / nullif((u.close / 31.1035) * f.usd_krw_rate, 0) - 1) * 100 * 100, 0) / 100 + 0.0
           AS premium_percent
  FROM gold_history k
  JOIN bar_close u ON u.date = k.date AND u.ticker = 'GLD=F'
  JOIN fx_history f ON f.date = k.date
  WHERE k.date BETWEEN {START} AND {RUN_DATE})"""

COIN_PREMIUM_HISTORY_SQL = _with(DAY_CANDLES, KLINES, BAR_CLOSES, COIN_PREMIUM) + "\nSELECT * FROM coin_premium"
GOLD_PREMIUM_HISTORY_SQL = _with(PAGES, GOLD_HISTORY, BAR_CLOSES, FX_HISTORY, GOLD_PREMIUM) + """
SELECT * FROM gold_premium"""


def _exact2(x: str) -> str:
    return f"(CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0)"


COIN_PREMIUM_SPOT_SQL = _with(BAR_CLOSES) + f""",
vq AS (
  SELECT asset, venue, (ts AT TIME ZONE 'UTC')::DATE AS date, ts, quote_id, value FROM quotes
  WHERE value IS NOT NULL AND NOT {_nan('value')} AND value <> 0),
lq AS (
  SELECT * FROM vq WHERE date = {RUN_DATE}
  QUALIFY row_number() OVER (PARTITION BY asset, venue ORDER BY ts DESC, quote_id DESC) = 1),
fb AS (
  SELECT close FROM bc WHERE ticker = 'KRW=X' AND date BETWEEN {RUN_DATE} - 5 AND {RUN_DATE}
    AND close IS NOT NULL AND close <> 0
  ORDER BY date DESC, loaded_at DESC, close DESC LIMIT 1),
rate AS (
  SELECT coalesce((SELECT value FROM lq WHERE asset = 'USDKRW' AND venue = 'fx'),
                  (SELECT close FROM fb)) AS r)
SELECT l.asset, {RUN_DATE} AS date, l.value AS local_price_krw, {_exact2('f.value')} AS foreign_price_usd,
       {_exact2('rate.r')} AS usd_krw_rate,
       {_exact2('(l.value / nullif(f.value * rate.r, 0) - 1) * 100')} AS premium_percent
FROM lq l JOIN lq f ON f.asset = l.asset AND f.venue = 'foreign', rate
WHERE l.venue = 'local' AND l.asset NOT IN ('USDKRW', 'GOLD') AND rate.r IS NOT NULL"""

GOLD_PREMIUM_SPOT_SQL = _with(BAR_CLOSES) + f""",
px AS ({PAGE_PRICES_SQL.replace("WITH p AS", "WITH p0 AS").replace("FROM p\n", "FROM p0\n")}),
krx AS (SELECT price AS krx FROM px WHERE request_date = {GOLD_SPOT_DATE}
        ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
lab AS ({LABELLED_RATES_SQL.replace("WITH p AS", "WITH p1 AS").replace("FROM p\n", "FROM p1\n")}),
spot AS (SELECT value AS rate FROM lab WHERE request_date = {GOLD_SPOT_DATE}
         ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1),
fb AS (SELECT close FROM bc WHERE ticker = 'KRW=X' AND date BETWEEN {GOLD_SPOT_DATE} - 5 AND {GOLD_SPOT_DATE}
       ORDER BY date DESC, loaded_at DESC, close DESC NULLS LAST LIMIT 1),
usd AS (SELECT close AS usd FROM bc WHERE ticker = 'GLD=F' AND date <= {GOLD_SPOT_DATE}
        ORDER BY date DESC, loaded_at DESC, close DESC NULLS LAST LIMIT 1),
v AS (SELECT (SELECT krx FROM krx) AS krx, (SELECT usd FROM usd) AS usd,
             coalesce((SELECT rate FROM spot), (SELECT close FROM fb)) AS rate)
SELECT {GOLD_SPOT_DATE} AS date, krx, usd, rate AS usd_krw_rate,
       {_exact2('(krx / ((usd / 31.1035) * rate) - 1) * 100')} AS premium_percent
FROM v WHERE krx IS NOT NULL AND usd IS NOT NULL AND rate IS NOT NULL AND rate <> 0"""

PREMIUM_WITH_SENTIMENT_SQL = _with(DAY_CANDLES, KLINES, BAR_CLOSES, COIN_PREMIUM, CRYPTO_SENTIMENT,
                                   CRYPTO_DAILY) + f"""
SELECT p.date, p.premium_percent, c.score, {_band('c.score')} AS label
FROM coin_premium p LEFT JOIN crypto_daily c ON c.date = p.date"""

# --- dashboard ----------------------------------------------------------------------------------


def _points(parts: list[tuple[str, str, str]], period_days: int = 365) -> str:
    """Chart points of (series name, table, column) over the trailing period ending at
    2025-01-04 12:00 UTC."""
    union = "\n  UNION ALL\n  ".join(
        f"SELECT '{name}' AS series, date, CAST({col} AS DOUBLE) AS value FROM {table}"
        for name, table, col in parts)
    return f"""
SELECT series, CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000 AS epoch_ms, value
FROM ({union}) pts
WHERE value IS NOT NULL AND NOT {_nan('value')}
  AND CAST(date AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-04 12:00:00' - INTERVAL {period_days} DAY
                                  AND TIMESTAMP '2025-01-04 12:00:00'"""


CHART_STOCK_VIEW_SQL = _with(BAR_CLOSES, STOCK_SENTIMENT, STOCK_DAILY, STOCK_PANEL, VOLATILITY) + _points(
    [("nasdaq", "stock_panel", "nasdaq"), ("sp500", "stock_panel", "sp500"),
     ("fear_greed", "stock_panel", "fear_greed"), ("close_price", "volatility", "close_price")])
CHART_CRYPTO_VIEW_SQL = _with(PAGES, MARKET_CHART, CRYPTO_SENTIMENT, COIN_PRICES, CRYPTO_DAILY, COIN_PANEL) + _points(
    [(c, "coin_panel", c) for c in ("crypto_fear_greed", "axc", "brn", "cyl", "dmt")])
CHART_PREMIUM_VIEW_SQL = _with(PAGES, DAY_CANDLES, BAR_CLOSES, COIN_PREMIUM, GOLD_HISTORY, FX_HISTORY,
                               GOLD_PREMIUM) + _points(
    [("coin_premium", "coin_premium", "premium_percent"), ("gold_premium", "gold_premium", "premium_percent")])

SENTIMENT_CARDS_SQL = _with(STOCK_SENTIMENT, STOCK_DAILY, CRYPTO_SENTIMENT, CRYPTO_DAILY) + f""",
latest AS (
  (SELECT 'stock' AS market, date, score FROM stock_daily WHERE date >= {START} AND score IS NOT NULL
   ORDER BY date DESC, score DESC LIMIT 1)
  UNION ALL
  (SELECT 'crypto' AS market, date, score FROM crypto_daily WHERE score IS NOT NULL
   ORDER BY date DESC, score DESC LIMIT 1)),
markets AS (SELECT * FROM (VALUES ('stock'), ('crypto')) t(market))
SELECT m.market, l.date, l.score, {_band('l.score', 0)} AS label, {_band('l.score', 1)} AS label_ko,
       {_band('l.score', 2)} AS color
FROM markets m LEFT JOIN latest l USING (market)"""

SENTIMENT_BANDS_SQL = f"""
SELECT score, {_band('score', 0)} AS label, {_band('score', 1)} AS label_ko, {_band('score', 2)} AS color
FROM (SELECT DISTINCT fear_greed_value AS score FROM legacy_panels)"""

# --- alignment, sources and reductions --------------------------------------------------------

_ALIGNED = [("nasdaq", "tcx"), ("sp500", "brd"), ("volatility", "vlt"), ("gold_usd", "gld"), ("usd_krw", "krw")]
_ALIGN_COLS = ", ".join(f"max(close) FILTER (WHERE series = '{s}') AS {c}" for s, c in _ALIGNED)
_ALIGN_IN = ", ".join(f"'{s}'" for s, _ in _ALIGNED)

ALIGNED_OUTER_SQL = _with(CLOSE_BARS) + f"""
SELECT date, {_ALIGN_COLS} FROM named WHERE series IN ({_ALIGN_IN}) GROUP BY date"""

ALIGNED_INNER_SQL = _with(CLOSE_BARS) + f"""
SELECT date, {_ALIGN_COLS} FROM named WHERE series IN ({_ALIGN_IN}) GROUP BY date
HAVING count(DISTINCT series) = 5"""

FORWARD_FILLED_SQL = _with(CLOSE_BARS) + f""",
a AS (SELECT date, {_ALIGN_COLS} FROM named WHERE series IN ({_ALIGN_IN}) GROUP BY date)
SELECT date, {", ".join(f"last_value({c} IGNORE NULLS) OVER (ORDER BY date) AS {c}" for _, c in _ALIGNED)}
FROM a"""

CLIPPED_CLOSES_SQL = _with(DAY_CANDLES, KLINES) + """,
anchors AS (SELECT substr(series, 5) AS code, min(date) AS anchor FROM dc
            WHERE series LIKE 'KRW-%' GROUP BY 1)
SELECT k.fetch_id, k.series, k.request_date, k.fetched_at, CAST(k.position AS INTEGER) AS position,
       k.date, k.close
FROM kl k JOIN anchors a ON k.series = a.code || 'USDT' WHERE k.date >= a.anchor"""

SYMBOL_MAP_SQL = """
WITH assets AS (SELECT asset FROM asset_symbols
                UNION SELECT series FROM payloads WHERE source = 'market_chart'),
sym AS (SELECT DISTINCT asset, symbol FROM asset_symbols WHERE exchange = 'spot_usdt')
SELECT a.asset, s.symbol, CASE WHEN s.symbol IS NOT NULL THEN 'klines' ELSE 'market_chart' END AS source,
       a.asset AS name
FROM assets a LEFT JOIN sym s USING (asset)"""

PREFERRED_ROWS_SQL = _with(KLINES, MARKET_CHART) + """,
sym AS (SELECT DISTINCT asset, symbol FROM asset_symbols WHERE exchange = 'spot_usdt'),
k AS (SELECT s.asset, 'klines' AS source, kl.fetch_id, CAST(kl.position AS INTEGER) AS position,
             kl.date, kl.close AS value FROM kl JOIN sym s ON kl.series = s.symbol),
m AS (SELECT series AS asset, 'market_chart' AS source, fetch_id, CAST(position AS INTEGER) AS position,
             date, price AS value FROM mc)
SELECT * FROM k UNION ALL SELECT * FROM m WHERE asset NOT IN (SELECT asset FROM k)"""

RATE_WITH_FALLBACK_SQL = _with(CLOSE_BARS) + f""",
days AS (SELECT DISTINCT (ts AT TIME ZONE 'UTC')::DATE AS date FROM quotes),
spot AS (
  SELECT date, value AS rate FROM (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS date, ts, quote_id, value FROM quotes
    WHERE asset = 'USDKRW' AND venue = 'fx' AND value IS NOT NULL AND NOT {_nan('value')} AND value <> 0)
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY ts DESC, quote_id DESC) = 1),
cl AS (SELECT date, close FROM named WHERE series = 'usd_krw' AND close IS NOT NULL AND close <> 0),
fb AS (SELECT d.date, (SELECT c.close FROM cl c WHERE c.date BETWEEN d.date - 5 AND d.date
                       ORDER BY c.date DESC LIMIT 1) AS close FROM days d)
SELECT d.date, coalesce(s.rate, f.close) AS usd_krw_rate,
       CASE WHEN s.rate IS NOT NULL THEN 'spot' WHEN f.close IS NOT NULL THEN 'close' END AS origin
FROM days d LEFT JOIN spot s USING (date) LEFT JOIN fb f USING (date)"""

COMPLETE_ASSET_QUOTES_SQL = """
SELECT quote_id, asset, venue, ts, value FROM quotes
WHERE asset IN (SELECT asset FROM quotes GROUP BY asset
                HAVING count(*) FILTER (WHERE venue = 'local') > 0
                   AND count(*) FILTER (WHERE venue = 'foreign') > 0)"""

APPENDED_BATCHES_SQL = _with(KLINES) + """
SELECT series, date, value, written_at, NULL::BIGINT AS fetch_id FROM stored_closes
UNION ALL
SELECT series, date, close AS value, NULL::TIMESTAMPTZ AS written_at, fetch_id FROM kl"""

NEWEST_ROWS_SQL = """
SELECT series, date, value, written_at, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY series
                               ORDER BY date DESC, written_at DESC, value DESC NULLS LAST) AS rank
  FROM stored_closes) WHERE rank <= 5"""

LAST_WRITTEN_SQL = """
SELECT series, date, value, written_at FROM stored_closes
QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY written_at DESC, value DESC NULLS LAST) = 1"""

FIRST_LANDED_CLOSES_SQL = _with(KLINES) + """
SELECT series, date, close, fetch_id FROM kl
QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY fetched_at, fetch_id, position) = 1"""

LATEST_SCORES_SQL = """
SELECT book, date, fear_greed_value AS score FROM legacy_panels WHERE fear_greed_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book ORDER BY date DESC, fear_greed_value DESC) = 1"""

LAST_CLOSES_SQL = _with(BAR_CLOSES) + """
SELECT ticker, date, close FROM bc
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, loaded_at DESC, close DESC NULLS LAST) = 1"""

SERIES_EXTENTS_SQL = """
SELECT series, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM stored_closes GROUP BY series"""

_SPINE = "unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE"

CALENDAR_SPINE_SQL = f"SELECT series, {_SPINE} AS date FROM stored_closes GROUP BY series"

CALENDAR_ALIGNED_SQL = _with(CLOSE_BARS) + f""",
spine AS (SELECT series, {_SPINE} AS date FROM named GROUP BY series)
SELECT s.series, s.date, n.close FROM spine s LEFT JOIN named n USING (series, date)
WHERE isodow(s.date) <= 5 AND s.date NOT IN (SELECT date FROM holidays WHERE market = 'US')"""

CALENDAR_ISSUES_SQL = f"""
WITH present AS (SELECT DISTINCT ticker, (ts AT TIME ZONE 'UTC')::DATE AS date FROM bars),
closed AS (SELECT DISTINCT date FROM holidays WHERE market = 'US'),
spine AS (SELECT ticker, {_SPINE} AS date FROM present GROUP BY ticker)
SELECT ticker, date, 'weekend' AS issue FROM present WHERE isodow(date) >= 6
UNION ALL
SELECT ticker, date, 'holiday' FROM present WHERE date IN (SELECT date FROM closed)
UNION ALL
SELECT s.ticker, s.date, 'missing' FROM spine s
WHERE isodow(s.date) <= 5 AND s.date NOT IN (SELECT date FROM closed)
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.ticker = s.ticker AND p.date = s.date)"""

_FIELDS = ["fear_greed_value", "price_axc_price", "price_brn_price", "price_cyl_price", "price_dmt_price"]
VALUE_CHECKS_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT book, '{f}' AS field, CAST({f} AS DOUBLE) AS v FROM legacy_panels" for f in _FIELDS)})
SELECT book, field, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL OR {_nan('v')}) AS empty,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT {_nan('v')} AND CASE WHEN field = 'fear_greed_value'
                         THEN v < 0 OR v > 100 ELSE v <= 0 END) AS out_of_range
FROM v GROUP BY book, field"""

# --- projections and filters ---------------------------------------------------------------------

RENAMED_PANELS_SQL = """
SELECT book, date, fear_greed_value AS crypto_fear_greed, price_axc_price AS axc, price_brn_price AS brn,
       price_cyl_price, price_dmt_price, classification FROM legacy_panels"""
SELECTED_PANEL_COLUMNS_SQL = "SELECT date, book, price_dmt_price, fear_greed_value FROM legacy_panels"
MIGRATED_PANELS_SQL = """
SELECT book, date, fear_greed_value AS crypto_fear_greed_value, price_axc_price AS axc,
       price_brn_price AS brn, price_cyl_price AS cyl, price_dmt_price AS dmt FROM legacy_panels"""
PANELS_WITHOUT_CLASSIFICATION_SQL = """
SELECT book, date, fear_greed_value, price_axc_price, price_brn_price, price_cyl_price, price_dmt_price
FROM legacy_panels"""
CLEANED_CLOSES_SQL = f"""
SELECT series, date, round_even(value * 100, 0) / 100 + 0.0 AS value, written_at FROM stored_closes
WHERE value IS NOT NULL AND NOT {_nan('value')} AND series IS NOT NULL AND date IS NOT NULL
  AND written_at IS NOT NULL"""
RUN_DATE_ROWS_SQL = f"SELECT * FROM stored_closes WHERE date = {RUN_DATE}"
DATE_RANGE_ROWS_SQL = "SELECT * FROM stored_closes WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"
TRAILING_ROWS_SQL = """
SELECT * FROM stored_closes
WHERE CAST(date AS TIMESTAMP) BETWEEN TIMESTAMP '2025-01-04 12:00:00' - INTERVAL 90 DAY
                                AND TIMESTAMP '2025-01-04 12:00:00'"""
SWITCHED_ON_SERIES_SQL = """
SELECT book, date, 'price_axc_price' AS series, price_axc_price AS value FROM legacy_panels
UNION ALL SELECT book, date, 'price_cyl_price', price_cyl_price FROM legacy_panels
UNION ALL SELECT book, date, 'fear_greed_value', CAST(fear_greed_value AS DOUBLE) FROM legacy_panels"""
PRESENT_RATES_SQL = f"""
SELECT quote_id, asset, venue, ts, value FROM quotes
WHERE asset = 'USDKRW' AND venue = 'fx' AND value IS NOT NULL AND NOT {_nan('value')} AND value <> 0"""
DATE_POSITIONS_SQL = """
SELECT series, date, value, written_at,
       row_number() OVER (PARTITION BY series ORDER BY date, written_at, value NULLS LAST) - 1 AS position
FROM stored_closes"""
SNAPSHOT_ROWS_SQL = "SELECT series, date, value, written_at FROM stored_closes"

UPSERTED_CLOSES_SQL = _with(KLINES) + """,
stored AS (
  SELECT series, date, value, written_at FROM stored_closes
  QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY written_at DESC, value DESC NULLS LAST) = 1),
incoming AS (
  SELECT regexp_replace(lower(series), 'usdt$', '') AS series, date, close AS value,
         fetched_at AS written_at FROM kl
  QUALIFY row_number() OVER (PARTITION BY regexp_replace(lower(series), 'usdt$', ''), date
                             ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1)
SELECT * FROM incoming
UNION ALL
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.series = s.series AND i.date = s.date)"""

# --- CSV text and scalar functions ----------------------------------------------------------------

_CELL_TRIM = r"'^[ \t\r]+|[ \t\r]+$'"
LENIENT = f"""
ln AS (SELECT DISTINCT file, line_no, text FROM csv_lines),
hdr AS (SELECT file, list_transform(string_split(text, ','), lambda x: regexp_replace(x, {_CELL_TRIM}, '', 'g'))
          AS header FROM ln WHERE line_no = 1),
bod AS (SELECT file, line_no, list_transform(string_split(text, ','), lambda x: regexp_replace(x, {_CELL_TRIM}, '', 'g'))
          AS cells FROM ln WHERE line_no > 1),
lr AS (SELECT b.file, b.line_no, b.cells, h.header FROM bod b JOIN hdr h USING (file) WHERE b.cells[1] <> ''),
lx AS (SELECT file, line_no, cells, header, unnest(generate_series(2, len(header))) AS i FROM lr),
lenient AS (SELECT file, line_no, cells[1] AS date_text, header[i] AS field, cells[i] AS value_text FROM lx)"""

LENIENT_ROWS_SQL = _with(LENIENT) + "\nSELECT file, line_no, date_text, field, value_text FROM lenient"


def _any_date(t: str) -> str:
    return rf"""(CASE
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({t} AS DATE)
  WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN TRY_CAST(substr({t}, 1, 10) AS DATE)
  WHEN regexp_full_match({t}, '\d{{4}}\.\d{{1,2}}\.\d{{1,2}}') THEN TRY_CAST(
    split_part({t}, '.', 1) || '-' || lpad(split_part({t}, '.', 2), 2, '0') || '-' ||
    lpad(split_part({t}, '.', 3), 2, '0') AS DATE) END)"""


PARSED_DATES_SQL = _with(LENIENT) + f"""
SELECT DISTINCT file, line_no, date_text,
       {_any_date(f"regexp_replace(date_text, {TRIM}, '', 'g')")} AS date FROM lenient"""

PARSED_AMOUNTS_SQL = _with(LENIENT) + f"""
SELECT file, line_no, field, value_text, {_amount('value_text')} AS amount FROM lenient"""

PREFIX_NUMBERS_SQL = _with(LENIENT) + r"""
SELECT file, line_no, field, value_text,
       TRY_CAST(nullif(regexp_extract(value_text, '^\s*([+-]?\d+)', 1), '') AS INTEGER) + 0 AS as_int,
       TRY_CAST(nullif(regexp_extract(value_text, '^\s*([+-]?\d+(\.\d+)?)', 1), '') AS DOUBLE) + 0.0 AS as_double
FROM lenient"""

CHART_TEXT_POINTS_SQL = _with(LENIENT) + r""",
p AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date_text AS DATE) END AS d,
         TRY_CAST(nullif(regexp_extract(value_text, '^\s*([+-]?\d+(\.\d+)?)', 1), '') AS DOUBLE) + 0.0 AS value
  FROM lenient WHERE file LIKE '%\_price.csv' ESCAPE '\' AND field = 'price')
SELECT file, line_no, CAST(d - DATE '1970-01-01' AS BIGINT) * 86400000 AS epoch_ms, value FROM p
WHERE d IS NOT NULL AND value IS NOT NULL"""

FIRST_NUMBERS_SQL = f"""
SELECT file, line_no, {_dec("replace(regexp_extract(text, '[0-9,.]+', 0), ',', '')")} AS number FROM csv_lines"""

HALF_EVEN_ROUNDED_SQL = f"""
SELECT quote_id, value, round_even(value * 100, 0) / 100 + 0.0 AS r2,
       round_even(value * 10000, 0) / 10000 + 0.0 AS r4
FROM quotes WHERE value IS NOT NULL AND NOT {_nan('value')}"""

EXACT_ROUNDED_SQL = f"""
SELECT quote_id, value, {_exact2('value')} AS r2
FROM quotes WHERE value IS NOT NULL AND NOT {_nan('value')}"""

FORMATTED_DATES_SQL = """
SELECT date, strftime(date, '%Y-%m-%d') AS iso, strftime(date, '%Y%m%d') AS compact,
       CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000 AS epoch_ms
FROM (SELECT DISTINCT date FROM stored_closes)"""

_MANIFEST = ", ".join(f"('{m}')" for m in ["axc_price.csv", "brn_price.csv", "cyl_price.csv", "dmt_price.csv",
                                          "crypto_fear_greed.csv", "vix_index.csv"])
CATALOG_SQL = f"""
WITH f AS (
  SELECT regexp_extract(file, '(^|/)exports/([^/]+)/', 2) AS book, regexp_extract(file, '([^/]+)$', 1) AS name,
         line_no, regexp_replace(split_part(text, ',', 1), {_CELL_TRIM}, '', 'g') AS first
  FROM (SELECT DISTINCT file, line_no, text FROM csv_lines)),
c AS (SELECT book, name, count(*) AS lines, count(*) FILTER (WHERE line_no > 1 AND first <> '') AS rows
      FROM f WHERE book <> '' GROUP BY book, name),
m AS (SELECT b.book, n.name FROM (SELECT DISTINCT book FROM c) b, (VALUES {_MANIFEST}) n(name))
SELECT m.book, m.name,
       CASE WHEN coalesce(c.lines, 0) = 0 THEN 'missing' WHEN coalesce(c.rows, 0) = 0 THEN 'empty' ELSE 'ok' END
         AS status,
       coalesce(c.rows, 0) AS rows
FROM m LEFT JOIN c USING (book, name)"""

_EXPORTS = [("axc_price.csv|price", "axc"), ("brn_price.csv|price", "brn"), ("cyl_price.csv|price", "cyl"),
            ("dmt_price.csv|price", "dmt"), ("crypto_fear_greed.csv|fear_greed_value", "crypto_fear_greed"),
            ("crypto_fear_greed.csv|classification", "classification")]
CONSOLIDATED_PANELS_SQL = _with(LENIENT) + rf""",
cells AS (
  SELECT regexp_extract(file, '(^|/)exports/([^/]+)/', 2) AS book,
         CASE regexp_extract(file, '([^/]+)$', 1) || '|' || field
           {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _EXPORTS)} END AS series,
         line_no,
         CASE WHEN regexp_full_match(date_text, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST(date_text AS DATE) END AS date,
         value_text
  FROM lenient),
latest AS (
  SELECT * FROM cells WHERE book <> '' AND series IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book, series, date ORDER BY line_no DESC) = 1)
SELECT book, date,
       {", ".join(f"max(CASE WHEN series = '{c}' THEN {_dec('value_text')} END) AS {c}" for c in ("axc", "brn", "cyl", "dmt"))},
       max(CASE WHEN series = 'crypto_fear_greed' AND regexp_full_match(value_text, '[+-]?\d+')
           THEN TRY_CAST(value_text AS INTEGER) END) AS crypto_fear_greed,
       max(CASE WHEN series = 'classification' THEN value_text END) AS classification
FROM latest GROUP BY book, date"""

# --- streaming ----------------------------------------------------------------------------------

DECODED_VALUES_SQL = _with(STOCK_SENTIMENT, CRYPTO_SENTIMENT, KLINES, MARKET_CHART, DAY_CANDLES) + """
SELECT fetch_id, CAST(position AS INTEGER) AS position, 'stock_sentiment' AS source, series, fetched_at, date,
       CAST(score AS DOUBLE) AS value FROM ss
UNION ALL SELECT fetch_id, position, 'crypto_sentiment', series, fetched_at, date, CAST(score AS DOUBLE) FROM cs
UNION ALL SELECT fetch_id, position, 'klines', series, fetched_at, date, close FROM kl
UNION ALL SELECT fetch_id, position, 'market_chart', series, fetched_at, date, price FROM mc
UNION ALL SELECT fetch_id, position, 'day_candles', series, fetched_at, date, price FROM dc"""

REFRESHED_PRICES_SQL = _with(KLINES, MARKET_CHART, DAY_CANDLES) + """,
el AS (
  SELECT 'klines' AS source, series, request_date, fetched_at, fetch_id, position, date, close AS value FROM kl
  UNION ALL SELECT 'market_chart', series, request_date, fetched_at, fetch_id, position, date, price FROM mc
  UNION ALL SELECT 'day_candles', series, request_date, fetched_at, fetch_id, position, date, price FROM dc)
SELECT source, series, date, value, fetched_at FROM el WHERE date >= request_date - 7
QUALIFY row_number() OVER (PARTITION BY source, series, date
                           ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1"""

REFRESH_FULL_COUNTS_SQL = "WITH payloads AS (SELECT * FROM main.payloads WHERE (fetched_at AT TIME ZONE 'UTC')::DATE <= " \
    f"{RUN_DATE}), bars AS (SELECT * FROM main.bars WHERE (loaded_at AT TIME ZONE 'UTC')::DATE <= {RUN_DATE}),\n" + \
    _with(PAGES, MARKET_CHART, DAY_CANDLES, BAR_CLOSES, STOCK_SENTIMENT, STOCK_DAILY, STOCK_PANEL,
          CRYPTO_SENTIMENT, COIN_PRICES, CRYPTO_DAILY, COIN_PANEL, COIN_PREMIUM, GOLD_HISTORY, FX_HISTORY,
          GOLD_PREMIUM).removeprefix("WITH ") + f""",
vol_all AS (SELECT date FROM bar_close WHERE ticker = '^VLT' AND close IS NOT NULL)
SELECT 'stock' AS table_name, (SELECT count(*) FROM stock_panel) AS rows
UNION ALL SELECT 'coin', (SELECT count(*) FROM coin_panel)
UNION ALL SELECT 'volatility', (SELECT count(*) FROM vol_all)
UNION ALL SELECT 'coin_premium', (SELECT count(*) FROM coin_premium)
UNION ALL SELECT 'gold_premium', (SELECT count(*) FROM gold_premium)"""


# --- monitoring ---------------------------------------------------------------------------------

PREMIUM_BY_COIN = f"""
local_by_coin AS (
  SELECT substr(series, 5) AS coin, date, price FROM dc WHERE series LIKE 'KRW-%'
  QUALIFY row_number() OVER (PARTITION BY substr(series, 5), date
                             ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1),
foreign_by_coin AS (
  SELECT regexp_extract(series, '^(.*)USDT$', 1) AS coin, date, close FROM kl WHERE series LIKE '%USDT'
  QUALIFY row_number() OVER (PARTITION BY regexp_extract(series, '^(.*)USDT$', 1), date
                             ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1),
premium_by_coin AS (
  SELECT l.coin, l.date, l.price AS local_price_krw, f.close AS foreign_price_usd, r.close AS usd_krw_rate,
         round_even((l.price / nullif(f.close * r.close, 0) - 1) * 100 * 100, 0) / 100 + 0.0 AS premium_percent
  FROM local_by_coin l JOIN foreign_by_coin f USING (coin, date)
  JOIN bar_close r ON r.date = l.date AND r.ticker = 'KRW=X')"""

PREMIUM_BY_COIN_SQL = _with(DAY_CANDLES, KLINES, BAR_CLOSES, PREMIUM_BY_COIN) + "\nSELECT * FROM premium_by_coin"

PREMIUM_SUMMARY_SQL = _with(DAY_CANDLES, KLINES, BAR_CLOSES, PREMIUM_BY_COIN) + """
SELECT coin, date_trunc('month', date)::DATE AS month, count(*) AS days, avg(premium_percent) AS mean_premium,
       min(premium_percent) AS min_premium, max(premium_percent) AS max_premium
FROM premium_by_coin WHERE premium_percent IS NOT NULL GROUP BY ALL"""

SERIES_GAPS_SQL = f"""
WITH present AS (SELECT DISTINCT ticker, (ts AT TIME ZONE 'UTC')::DATE AS date FROM bars),
closed AS (SELECT DISTINCT date FROM holidays WHERE market = 'US'),
cal AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (
    SELECT {_SPINE} AS date FROM present) d
  WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM closed)),
spine AS (SELECT ticker, {_SPINE} AS date FROM present GROUP BY ticker),
missing AS (
  SELECT s.ticker, s.date, c.day_no FROM spine s JOIN cal c USING (date)
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.ticker = s.ticker AND p.date = s.date)),
runs AS (SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM missing)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM runs GROUP BY ticker, run"""

LANDING_LAG_SQL = """
WITH f AS (SELECT DISTINCT fetch_id, source,
                  date_diff('day', request_date, (fetched_at AT TIME ZONE 'UTC')::DATE) AS lag FROM payloads)
SELECT source, count(*) AS fetches, count(*) FILTER (WHERE lag <= 0) AS same_day,
       count(*) FILTER (WHERE lag > 7) AS late, max(lag) AS max_lag_days
FROM f GROUP BY source"""

BAR_REVISIONS_SQL = f"""
WITH b AS (SELECT ticker, ts, count(*) AS n,
                  count(DISTINCT CASE WHEN {_nan('close')} THEN NULL ELSE close END) AS closes
           FROM bars GROUP BY ticker, ts),
d AS (SELECT ticker, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM bars) GROUP BY ticker)
SELECT b.ticker, count(*) AS bars, count(*) FILTER (WHERE closes > 1) AS revised_bars,
       sum(n) - any_value(d.distinct_rows) AS repeated_rows
FROM b JOIN d USING (ticker) GROUP BY b.ticker"""

PREMIUM_OUTLIERS_SQL = _with(DAY_CANDLES, KLINES, BAR_CLOSES, PREMIUM_BY_COIN) + """,
w AS (
  SELECT coin, date, premium_percent,
         avg(premium_percent) OVER t AS mean_premium, stddev_samp(premium_percent) OVER t AS std_premium,
         count(premium_percent) OVER t AS points
  FROM premium_by_coin WHERE premium_percent IS NOT NULL
  WINDOW t AS (PARTITION BY coin ORDER BY date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING
                                               AND INTERVAL 1 DAY PRECEDING))
SELECT * FROM w WHERE points >= 10 AND std_premium > 0 AND abs(premium_percent - mean_premium) > 3 * std_premium"""

PREMIUM_WITH_SENTIMENT_BY_COIN_SQL = _with(DAY_CANDLES, KLINES, BAR_CLOSES, PREMIUM_BY_COIN, CRYPTO_SENTIMENT,
                                           CRYPTO_DAILY) + f"""
SELECT p.coin, p.date, p.premium_percent, c.score, {_band('c.score')} AS label
FROM premium_by_coin p LEFT JOIN crypto_daily c ON c.date = p.date"""

# --- looking back -------------------------------------------------------------------------------

DAILY_RUN_AUDIT_SQL = _with(KLINES, MARKET_CHART, DAY_CANDLES) + f""",
els AS (
  SELECT 'klines' AS source, series, date, request_date, fetched_at, fetch_id, position, close AS value FROM kl
  UNION ALL SELECT 'market_chart', series, date, request_date, fetched_at, fetch_id, position, price FROM mc
  UNION ALL SELECT 'day_candles', series, date, request_date, fetched_at, fetch_id, position, price FROM dc),
pub AS (SELECT source, series, date, value AS published FROM els WHERE request_date = date
        {_newest('source, series, date')}),
fin AS (SELECT source, series, date, value AS settled FROM els WHERE request_date > date
        {_newest('source, series, date')})
SELECT source, series, date, published, settled,
       CASE WHEN published IS NULL THEN 'missed' WHEN settled IS NULL THEN 'open'
            WHEN published = settled THEN 'same' ELSE 'changed' END AS status,
       (settled / nullif(published, 0) - 1) * 100 AS change_percent
FROM pub FULL JOIN fin USING (source, series, date)"""

_GOLD_RUNS = f"""
seen_px AS (SELECT request_date AS date, price FROM ({PAGE_PRICES_SQL})
            QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
seen_rate AS (SELECT request_date AS date, value FROM ({LABELLED_RATES_SQL})
              QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
seen AS (
  SELECT date, price,
         (SELECT close FROM bar_close b WHERE ticker = 'GLD=F' AND b.date <= p.date ORDER BY b.date DESC LIMIT 1) AS usd,
         coalesce((SELECT value FROM seen_rate r WHERE r.date = p.date),
                  (SELECT close FROM bar_close b WHERE ticker = 'KRW=X' AND close <> 0
                     AND b.date BETWEEN p.date - 5 AND p.date ORDER BY b.date DESC LIMIT 1)) AS rate
  FROM seen_px p),
spot AS (SELECT date, {_exact2('(price / nullif((usd / 31.1035) * rate, 0) - 1) * 100')} AS spot_premium FROM seen),
settled AS (SELECT date, premium_percent AS settled_premium FROM gold_premium)"""

GOLD_PREMIUM_AUDIT_SQL = _with(
    "payloads AS (SELECT * FROM gold_payloads)", PAGES, GOLD_HISTORY, BAR_CLOSES, FX_HISTORY, GOLD_PREMIUM, _GOLD_RUNS) + """
SELECT date, spot_premium, settled_premium, spot_premium - settled_premium AS difference
FROM spot FULL JOIN settled USING (date) WHERE spot_premium IS NOT NULL OR settled_premium IS NOT NULL"""

INTRADAY_PREMIUM_SQL = f"""
WITH q AS (SELECT * FROM quotes WHERE value IS NOT NULL AND NOT {_nan('value')} AND value <> 0),
priced AS (
  SELECT l.quote_id, l.asset, l.ts, l.value AS local_price, f.value AS foreign_price
  FROM q l JOIN q f ON f.asset = l.asset AND f.venue = 'foreign' AND f.ts BETWEEN l.ts - INTERVAL 1 HOUR AND l.ts
  WHERE l.venue = 'local'
  QUALIFY row_number() OVER (PARTITION BY l.quote_id ORDER BY f.ts DESC, f.quote_id DESC) = 1),
rated AS (
  SELECT p.*, r.value AS usd_krw_rate
  FROM priced p JOIN q r ON r.asset = 'USDKRW' AND r.venue = 'fx' AND r.ts BETWEEN p.ts - INTERVAL 1 HOUR AND p.ts
  QUALIFY row_number() OVER (PARTITION BY p.quote_id ORDER BY r.ts DESC, r.quote_id DESC) = 1)
SELECT *, {_exact2("""(CASE WHEN asset = 'GOLD' THEN local_price / ((foreign_price / 31.1035) * usd_krw_rate)
                       ELSE local_price / (foreign_price * usd_krw_rate) END - 1) * 100""")} AS premium_percent
FROM rated"""

SENTIMENT_FORWARD_RETURNS_SQL = _with(
    PAGES, MARKET_CHART, CRYPTO_SENTIMENT, COIN_PRICES, CRYPTO_DAILY, BAR_CLOSES, STOCK_SENTIMENT, STOCK_DAILY, STOCK_PANEL) + f""",
priced AS (
  SELECT 'stock' AS market, 'nasdaq' AS series, date, nasdaq AS price, fear_greed AS score FROM stock_panel
  UNION ALL SELECT 'stock', 'sp500', date, sp500, fear_greed FROM stock_panel
  UNION ALL SELECT 'crypto', p.asset, p.date, p.price, c.score FROM coin_prices p LEFT JOIN crypto_daily c USING (date)),
good AS (SELECT * FROM priced WHERE price > 0 AND NOT {_nan('price')})
SELECT a.market, a.series, h.h AS horizon_days, {_band('a.score')} AS label, count(*) AS pairs,
       avg((b.price / a.price - 1) * 100) AS mean_return, count(*) FILTER (WHERE b.price > a.price) AS rising
FROM good a CROSS JOIN (VALUES (7), (28), (91)) h(h)
JOIN good b ON b.market = a.market AND b.series = a.series AND b.date = a.date + h.h
WHERE a.score IS NOT NULL GROUP BY ALL"""

# --- kept current -------------------------------------------------------------------------------

_READINGS = f"""
spot AS (SELECT * FROM ({SPOT_PRICES_SQL}) WHERE price <> 0),
rates AS (
  SELECT request_date AS date, value AS rate FROM ({LABELLED_RATES_SQL}) WHERE value <> 0
  QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
spot_side AS (
  SELECT source, request_date AS date, price,
         CASE source WHEN 'spot_local' THEN substr(series, 5) ELSE regexp_replace(series, 'USDT$', '') END AS asset
  FROM spot WHERE (source = 'spot_local' AND series LIKE 'KRW-_%') OR (source = 'spot_foreign' AND series LIKE '%_USDT')
  QUALIFY row_number() OVER (PARTITION BY source, series, request_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
priced AS (
  SELECT l.asset, l.date, l.price AS local, f.price AS foreign_price, coalesce(r.rate, (
           SELECT close FROM bar_close b WHERE b.ticker = 'KRW=X' AND b.date BETWEEN l.date - 5 AND l.date
             AND b.close IS NOT NULL AND b.close <> 0 ORDER BY b.date DESC LIMIT 1)) AS fx
  FROM spot_side l JOIN spot_side f ON f.asset = l.asset AND f.date = l.date AND f.source = 'spot_foreign'
  LEFT JOIN rates r ON r.date = l.date WHERE l.source = 'spot_local')"""

LIVE_PREMIUMS_SQL = _with(BAR_CLOSES, _READINGS) + f"""
SELECT asset, date, local AS local_price_krw, {_exact2('foreign_price')} AS foreign_price_usd, {_exact2('fx')} AS usd_krw_rate,
       {_exact2('(local / (foreign_price * fx) - 1) * 100')} AS premium_percent
FROM priced WHERE fx IS NOT NULL"""

SOURCE_OUTAGES_SQL = _with(_CLASSES) + """,
landed AS (
  SELECT DISTINCT p.fetch_id, p.source, p.series, p.fetched_at,
         c.class = 'ok' OR coalesce(p.status = 200 AND p.body = '[]' AND p.page >= 2, false) AS usable
  FROM payloads p JOIN cls c USING (fetch_id)),
good AS (
  SELECT source, series, fetched_at AS silent_since,
         lead(fetched_at) OVER (PARTITION BY source, series ORDER BY fetched_at) AS resumed_at
  FROM landed WHERE usable)
SELECT source, series, silent_since, resumed_at, (
         SELECT count(*) FROM landed b WHERE b.source = g.source AND b.series = g.series AND NOT b.usable
           AND b.fetched_at > g.silent_since AND (g.resumed_at IS NULL OR b.fetched_at < g.resumed_at)) AS bad_fetches
FROM good g
WHERE coalesce(resumed_at, (SELECT max(fetched_at) FROM payloads)) - silent_since > INTERVAL 48 HOUR"""

LAST_RUN = "TIMESTAMPTZ '2026-12-31 12:00:00+00'"
CHANGED_PREMIUMS_SQL = f"""
WITH new AS ({PREMIUM_BY_COIN_SQL}),
old AS (
  WITH payloads AS (SELECT * FROM main.payloads WHERE fetched_at <= {LAST_RUN}),
  bars AS (SELECT * FROM main.bars WHERE loaded_at <= {LAST_RUN}), {PREMIUM_BY_COIN_SQL.strip()[len("WITH"):]})
SELECT n.coin AS asset, n.date, n.local_price_krw, n.foreign_price_usd, n.usd_krw_rate, n.premium_percent,
       o.premium_percent AS previous_premium, CASE WHEN o.coin IS NULL THEN 'added' ELSE 'changed' END AS change
FROM new n LEFT JOIN old o ON o.coin = n.coin AND o.date = n.date
WHERE o.coin IS NULL OR (n.local_price_krw, n.foreign_price_usd, n.usd_krw_rate, n.premium_percent)
  IS DISTINCT FROM (o.local_price_krw, o.foreign_price_usd, o.usd_krw_rate, o.premium_percent)"""

PRICE_VERSIONS_SQL = _with(KLINES, MARKET_CHART, DAY_CANDLES) + """,
els AS (
  SELECT source, series, date, fetched_at, fetch_id, position, close AS value FROM kl
  UNION ALL SELECT source, series, date, fetched_at, fetch_id, position, price FROM mc
  UNION ALL SELECT source, series, date, fetched_at, fetch_id, position, price FROM dc),
seen AS (
  SELECT * FROM els
  QUALIFY row_number() OVER (PARTITION BY source, series, date, fetched_at ORDER BY fetch_id DESC, position DESC) = 1),
starts AS (
  SELECT * FROM seen
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY source, series, date ORDER BY fetched_at))
SELECT source, series, date, fetched_at AS known_from,
       lead(fetched_at) OVER (PARTITION BY source, series, date ORDER BY fetched_at) AS known_until, value
FROM starts"""

PREMIUM_EPISODES_SQL = f"""
WITH RECURSIVE premium AS (
  SELECT *, row_number() OVER (PARTITION BY asset ORDER BY ts, quote_id) AS n FROM ({INTRADAY_PREMIUM_SQL})),
walk AS (
  SELECT asset, 0::BIGINT AS n, false AS is_open, NULL::BIGINT AS episode FROM (SELECT DISTINCT asset FROM premium)
  UNION ALL
  SELECT p.asset, p.n, CASE WHEN w.is_open THEN p.premium_percent >= 2 ELSE p.premium_percent >= 3 END,
         CASE WHEN w.is_open THEN w.episode WHEN p.premium_percent >= 3 THEN p.quote_id END
  FROM walk w JOIN premium p ON p.asset = w.asset AND p.n = w.n + 1)
SELECT episode AS quote_id, p.asset, min(ts) AS started_at, min(ts) FILTER (WHERE NOT is_open) AS ended_at,
       arg_min(ts, (-premium_percent, ts)) FILTER (WHERE is_open) AS peak_at,
       max(premium_percent) FILTER (WHERE is_open) AS peak_premium, count(*) FILTER (WHERE is_open) AS quotes
FROM walk w JOIN premium p ON p.asset = w.asset AND p.n = w.n
WHERE episode IS NOT NULL GROUP BY episode, p.asset"""

COIN_PEERS_SQL = _with(PAGES, MARKET_CHART, COIN_PRICES) + f""",
returns AS (
  SELECT a.asset, a.date, a.price / b.price - 1 AS ret FROM coin_prices a
  JOIN coin_prices b ON b.asset = a.asset AND b.date = a.date - 1 WHERE a.price > 0 AND b.price > 0),
pairs AS (
  SELECT a.asset, b.asset AS peer, count(*) AS common_days, round(corr(a.ret, b.ret), 6) + 0.0 AS correlation
  FROM returns a JOIN returns b ON b.date = a.date AND b.asset <> a.asset GROUP BY a.asset, b.asset
  HAVING count(*) >= 90 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))
SELECT asset, row_number() OVER (PARTITION BY asset ORDER BY correlation DESC, peer) AS rank, peer, common_days, correlation
FROM pairs QUALIFY rank <= 5"""

FALLBACK_CHECK_SQL = _with(PAGES, MARKET_CHART, COIN_PRICES) + """,
days AS (
  SELECT asset, date, m.price AS main, f.price AS fallback, abs(f.price / nullif(m.price, 0) - 1) * 100 AS difference
  FROM coin_primary m FULL JOIN mc_daily f USING (asset, date))
SELECT asset, count(*) FILTER (WHERE main IS NOT NULL AND fallback IS NOT NULL) AS common_days,
       count(*) FILTER (WHERE fallback IS NULL) AS main_only_days, count(*) FILTER (WHERE main IS NULL) AS fallback_only_days,
       avg(difference) AS mean_difference_percent, max(difference) AS greatest_difference_percent,
       arg_min(date, (-difference, date)) FILTER (WHERE difference IS NOT NULL) AS greatest_date
FROM days GROUP BY asset HAVING count(main) > 0 AND count(fallback) > 0"""
