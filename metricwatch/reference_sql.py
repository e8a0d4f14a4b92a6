"""Reference SQL for the jobs, in DuckDB's dialect, over the tables registered as views.

Each constant restates what one job computes in plain SQL, written independently of the
Spark code, so tests can compare both engines on the same tables. Scores are rounded to six
decimals in the comparison only; the jobs themselves never round.
"""

from __future__ import annotations

_SALE = ("NOT (coalesce(starts_with(invoice, 'C'), false) OR coalesce(starts_with(invoice, 'A'), false)"
         " OR coalesce(price = 0, false))")

_ROW_TYPE = ("CASE WHEN starts_with(invoice, 'C') THEN 'cancellation' "
             "WHEN starts_with(invoice, 'A') THEN 'adjustment' "
             "WHEN price = 0 THEN 'correction' ELSE 'sale' END")


def _daily(keys: str = "", where: str = "TRUE") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
  SELECT {k}CAST(invoice_ts AS DATE) AS day,
         coalesce(sum(quantity * price), 0)::DOUBLE AS revenue,
         count(DISTINCT invoice)::BIGINT AS orders,
         coalesce(sum(quantity), 0)::BIGINT AS quantity
  FROM invoice_lines
  WHERE {_SALE} AND invoice_ts IS NOT NULL AND {where}
  GROUP BY ALL"""


def _z(m: str) -> str:
    return (f"CASE WHEN {m} IS NULL OR {m}_n < 3 THEN NULL "
            f"WHEN {m}_lo < {m}_hi AND {m}_sd > 0 THEN ({m} - {m}_mean) / {m}_sd "
            f"WHEN {m} > {m}_hi THEN 'inf'::DOUBLE WHEN {m} < {m}_lo THEN '-inf'::DOUBLE END")


def _stats(m: str) -> str:
    return (f"count({m}) OVER w AS {m}_n, avg({m}::DOUBLE) OVER w AS {m}_mean, "
            f"stddev_samp({m}::DOUBLE) OVER w AS {m}_sd, min({m}::DOUBLE) OVER w AS {m}_lo, "
            f"max({m}::DOUBLE) OVER w AS {m}_hi")


def _scored(source: str, keys: str = "", window: int = 8, threshold: float = 2.5,
            weekday: bool = True) -> str:
    part = ", ".join([p for p in (keys, "dayofweek(day)" if weekday else "") if p])
    part_clause = f"PARTITION BY {part}" if part else ""
    k = f"{keys}, " if keys else ""
    flags = {m: f"coalesce(round(abs({m}_zscore), 9) >= {threshold}, false)"
             for m in ("revenue", "orders", "quantity")}
    return f"""
  SELECT {k}day, revenue, orders, quantity, dayname(day) AS day_of_week,
         revenue_zscore, {flags['revenue']} AS revenue_anomaly,
         orders_zscore, {flags['orders']} AS orders_anomaly,
         quantity_zscore, {flags['quantity']} AS quantity_anomaly,
         {flags['revenue']} OR {flags['orders']} OR {flags['quantity']} AS any_anomaly
  FROM (
    SELECT *, {_z('revenue')} AS revenue_zscore, {_z('orders')} AS orders_zscore,
           {_z('quantity')} AS quantity_zscore
    FROM (SELECT *, {_stats('revenue')}, {_stats('orders')}, {_stats('quantity')}
          FROM ({source})
          WINDOW w AS ({part_clause} ORDER BY day ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)))"""


DAILY = _daily()
SCORED = _scored(DAILY)

CLASSIFY_ROWS_SQL = f"SELECT *, {_ROW_TYPE} AS row_type FROM invoice_lines"
FILTER_SALES_SQL = f"SELECT *, 'sale' AS row_type FROM invoice_lines WHERE {_SALE}"
LINE_REVENUE_SQL = (f"SELECT *, 'sale' AS row_type, (quantity * price)::DOUBLE AS revenue "
                    f"FROM invoice_lines WHERE {_SALE}")
CALENDAR_DAY_SQL = "SELECT invoice, invoice_ts, CAST(invoice_ts AS DATE) AS day FROM invoice_lines"
DAILY_METRICS_SQL = DAILY
DAILY_METRICS_BY_COUNTRY_SQL = _daily("country")
DAILY_METRICS_BY_STOCK_CODE_SQL = _daily("stock_code")
DAILY_ROW_TYPE_COUNTS_SQL = f"""
  SELECT CAST(invoice_ts AS DATE) AS day, {_ROW_TYPE} AS row_type, count(*)::BIGINT AS n_rows,
         count(DISTINCT invoice)::BIGINT AS n_invoices
  FROM invoice_lines WHERE invoice_ts IS NOT NULL GROUP BY ALL"""
CHRONOLOGICAL_SQL = f"SELECT * FROM ({DAILY}) ORDER BY day"
FIRST_DAYS_SQL = f"SELECT * FROM ({DAILY}) ORDER BY day LIMIT 10"
FIRST_DAYS_BY_COUNTRY_SQL = f"""
  SELECT country, rank::INTEGER AS rank, day, revenue, orders, quantity FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY day) AS rank
    FROM ({_daily('country')})) WHERE rank <= 10"""
WEEKDAY_NAME_SQL = f"SELECT day, dayname(day) AS day_of_week FROM ({DAILY})"
DATE_LABEL_SQL = f"SELECT day, strftime(day, '%B %d, %Y') AS date_label FROM ({DAILY})"
ROW_TYPE_COUNTS_SQL = (f"SELECT {_ROW_TYPE} AS row_type, count(*)::BIGINT AS n_rows FROM invoice_lines "
                       "GROUP BY 1 ORDER BY n_rows DESC, row_type")
STAGE_COUNTS_SQL = f"""
  SELECT count(*)::BIGINT AS sale_rows, count(DISTINCT CAST(invoice_ts AS DATE))::BIGINT AS daily_rows
  FROM invoice_lines WHERE {_SALE}"""
DESCRIBE_DAILY_SQL = f"""
  WITH d AS ({DAILY}),
  s AS (SELECT 'day' AS metric, (day - DATE '1970-01-01')::DOUBLE AS v FROM d
        UNION ALL SELECT 'revenue', revenue FROM d
        UNION ALL SELECT 'orders', orders::DOUBLE FROM d
        UNION ALL SELECT 'quantity', quantity::DOUBLE FROM d)
  SELECT metric, count(v)::BIGINT AS n, avg(v) AS mean,
         CASE WHEN metric = 'day' THEN NULL ELSE stddev_samp(v) END AS stddev, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
         max(v) AS max
  FROM s GROUP BY metric"""

_BASELINE = f"""
  SELECT day, revenue,
         lag(revenue) OVER (PARTITION BY dayofweek(day) ORDER BY day) AS previous,
         CASE WHEN count(revenue) OVER w >= 3 THEN avg(revenue) OVER w END AS baseline_mean,
         CASE WHEN count(revenue) OVER w >= 3 THEN stddev_samp(revenue) OVER w END AS baseline_stddev
  FROM ({DAILY})
  WINDOW w AS (PARTITION BY dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""
WEEKDAY_LAG_SQL = f"SELECT day, revenue, previous FROM ({_BASELINE})"
BASELINE_MEAN_SQL = f"SELECT day, revenue, baseline_mean FROM ({_BASELINE})"
BASELINE_STDDEV_SQL = f"SELECT day, revenue, baseline_stddev FROM ({_BASELINE})"
WEEKDAY_ZSCORE_SQL = f"SELECT day, revenue, revenue_zscore FROM ({SCORED})"
ANOMALY_FLAG_SQL = f"SELECT day, revenue_zscore, revenue_anomaly FROM ({SCORED})"
DETECT_METRIC_SQL = (f"SELECT day, revenue, orders, quantity, day_of_week, revenue_zscore, revenue_anomaly "
                     f"FROM ({SCORED})")
DETECT_ALL_METRICS_SQL = SCORED
ANY_ANOMALY_SQL = (f"SELECT day, revenue_anomaly, orders_anomaly, quantity_anomaly, any_anomaly "
                   f"FROM ({SCORED})")
FLAGGED_DAYS_SQL = f"SELECT * FROM ({SCORED}) WHERE any_anomaly"
FLAG_COUNTS_SQL = (f"SELECT count_if(any_anomaly)::BIGINT AS flagged_days, count(*)::BIGINT AS total_days "
                   f"FROM ({SCORED})")
SCORES_BY_COUNTRY_SQL = _scored(_daily("country"), "country")
SCORES_BY_STOCK_CODE_SQL = _scored(_daily("stock_code"), "stock_code")
FLAG_COUNTS_BY_COUNTRY_SQL = f"""
  SELECT country, count_if(any_anomaly)::BIGINT AS flagged_days, count(*)::BIGINT AS total_days,
         count_if(any_anomaly) / count(*) AS flag_rate
  FROM ({SCORES_BY_COUNTRY_SQL}) GROUP BY country"""
_PLAIN = _scored(DAILY, weekday=False)
PLAIN_ROLLING_SCORES_SQL = (
    "SELECT day, revenue, orders, quantity, revenue_zscore, revenue_anomaly, orders_zscore, "
    f"orders_anomaly, quantity_zscore, quantity_anomaly, any_anomaly FROM ({_PLAIN})")
WEEKDAY_VS_PLAIN_FLAGS_SQL = f"""
  SELECT a.day, a.day_of_week, a.any_anomaly AS weekday_flag, b.any_anomaly AS plain_flag
  FROM ({SCORED}) a JOIN ({_PLAIN}) b USING (day) WHERE a.any_anomaly <> b.any_anomaly"""

_FLAGGED_LIST = """
  list_filter(['revenue', 'orders', 'quantity'],
              lambda m: CASE m WHEN 'revenue' THEN revenue_anomaly WHEN 'orders' THEN orders_anomaly
                          ELSE quantity_anomaly END)"""


def _dir(m: str) -> str:
    return f"CASE WHEN {m}_zscore > 0 THEN 'increased' ELSE 'decreased' END"


_PATTERNED = f"""
  SELECT *, CASE
      WHEN revenue_anomaly AND orders_anomaly AND quantity_anomaly
           AND {_dir('revenue')} = {_dir('orders')} AND {_dir('orders')} = {_dir('quantity')} THEN 'broad'
      WHEN revenue_anomaly AND orders_anomaly AND quantity_anomaly THEN 'mixed'
      WHEN revenue_anomaly AND NOT orders_anomaly AND NOT quantity_anomaly THEN 'price_mix'
      WHEN NOT revenue_anomaly AND (orders_anomaly OR quantity_anomaly) THEN 'volume'
      WHEN revenue_anomaly AND quantity_anomaly AND NOT orders_anomaly THEN 'basket'
      ELSE 'other' END AS pattern
  FROM ({SCORED}) WHERE any_anomaly"""
FLAGGED_METRICS_SQL = f"SELECT day, array_to_string({_FLAGGED_LIST}, ',') AS flagged_metrics FROM ({SCORED}) WHERE any_anomaly"
METRIC_DIRECTION_SQL = f"""
  SELECT day, 'revenue' AS metric, {_dir('revenue')} AS direction FROM ({SCORED}) WHERE revenue_anomaly
  UNION ALL SELECT day, 'orders', {_dir('orders')} FROM ({SCORED}) WHERE orders_anomaly
  UNION ALL SELECT day, 'quantity', {_dir('quantity')} FROM ({SCORED}) WHERE quantity_anomaly"""
ANOMALY_PATTERN_SQL = f"SELECT day, pattern FROM ({_PATTERNED})"
PATTERN_COUNTS_SQL = f"SELECT pattern, count(*)::BIGINT AS n_days FROM ({_PATTERNED}) GROUP BY pattern"
MOST_EXTREME_DAYS_SQL = f"""
  SELECT rank::INTEGER AS rank, day, metric, max_abs_zscore, pattern FROM (
    SELECT *, row_number() OVER (ORDER BY max_abs_zscore DESC, day) AS rank FROM (
      SELECT day, pattern, greatest(ra, oa, qa) AS max_abs_zscore,
             CASE WHEN ra = greatest(ra, oa, qa) THEN 'revenue'
                  WHEN oa = greatest(ra, oa, qa) THEN 'orders' ELSE 'quantity' END AS metric
      FROM (SELECT *, abs(revenue_zscore) AS ra, abs(orders_zscore) AS oa,
                   abs(quantity_zscore) AS qa FROM ({_PATTERNED}))))
  WHERE rank <= 15"""


def _grid(windows, thresholds) -> str:
    parts = []
    for w in windows:
        s = _scored(DAILY, window=w)
        for t in thresholds:
            parts.append(f"""
  SELECT {w}::INTEGER AS baseline_window, {t}::DOUBLE AS threshold,
         count_if(coalesce(greatest(round(abs(revenue_zscore), 9), round(abs(orders_zscore), 9),
                                    round(abs(quantity_zscore), 9)) >= {t}, false))::BIGINT AS flagged_days,
         count(*)::BIGINT AS total_days
  FROM ({s})""")
    return " UNION ALL ".join(parts)


FLAG_RATE_GRID_SQL = (f"SELECT *, flagged_days / total_days AS flag_rate FROM "
                      f"({_grid((4, 8, 12), (2.0, 2.5, 3.0, 3.5))})")
THRESHOLD_FOR_TARGET_RATE_SQL = f"""
  WITH g AS (SELECT *, flagged_days / total_days AS flag_rate FROM
             ({_grid((4, 8, 12), [round(2.0 + i / 10, 1) for i in range(31)])})),
  best AS (SELECT baseline_window, min(threshold) AS threshold FROM g WHERE flag_rate <= 0.08
           GROUP BY baseline_window)
  SELECT w.baseline_window, best.threshold, g.flag_rate, g.flagged_days
  FROM (SELECT DISTINCT baseline_window FROM g) w
  LEFT JOIN best USING (baseline_window)
  LEFT JOIN g ON g.baseline_window = w.baseline_window AND g.threshold = best.threshold"""

TABLE_STRUCTURE_SQL = """
  SELECT column_index::INTEGER AS position, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
              WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'INTEGER' THEN 'int'
              ELSE lower(data_type) END AS data_type,
         (SELECT count(*) FROM invoice_lines)::BIGINT AS n_rows,
         (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'invoice_lines')::INTEGER AS n_columns
  FROM duckdb_columns() WHERE table_name = 'invoice_lines'"""
MISSING_VALUES_SQL = """
  WITH c AS (SELECT count(*) AS n,
    count_if(invoice IS NULL) AS invoice, count_if(stock_code IS NULL) AS stock_code,
    count_if(description IS NULL) AS description, count_if(quantity IS NULL) AS quantity,
    count_if(invoice_ts IS NULL) AS invoice_ts, count_if(price IS NULL OR isnan(price)) AS price,
    count_if(customer_id IS NULL) AS customer_id, count_if(country IS NULL) AS country,
    count_if(loaded_at IS NULL) AS loaded_at FROM invoice_lines)
  SELECT column_name, n_missing::BIGINT AS n_missing,
         CASE WHEN n > 0 THEN round_even(100.0 * n_missing / n, 1) END AS pct_missing
  FROM (UNPIVOT c ON invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
        country, loaded_at INTO NAME column_name VALUE n_missing)"""
DATE_RANGE_SQL = "SELECT min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts FROM invoice_lines"
QUALITY_COUNTS_SQL = """
  SELECT count_if(quantity < 0)::BIGINT AS negative_quantity,
         count_if(starts_with(invoice, 'C'))::BIGINT AS cancelled,
         count_if(price = 0)::BIGINT AS zero_price, count_if(price < 0)::BIGINT AS negative_price
  FROM invoice_lines"""


def _samples(issue: str, cond: str, k: int) -> str:
    order = ("invoice_ts NULLS LAST, invoice NULLS LAST, stock_code NULLS LAST, description NULLS LAST, "
             "quantity NULLS LAST, price NULLS LAST, customer_id NULLS LAST, country NULLS LAST, "
             "loaded_at NULLS LAST")
    return f"""
  SELECT '{issue}' AS issue, (row_number() OVER (ORDER BY {order}))::INTEGER AS rank,
         invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, loaded_at
  FROM invoice_lines WHERE {cond} QUALIFY rank <= {k}"""


QUALITY_SAMPLES_SQL = " UNION ALL ".join([
    _samples("negative_quantity", "quantity < 0", 3), _samples("negative_price", "price < 0", 5),
    _samples("zero_price", "price = 0", 5)])

_CUTOFF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
DAILY_METRICS_AS_OF_SQL = _daily(where=f"loaded_at <= {_CUTOFF}")
RESTATED_DAYS_SQL = f"""
  SELECT day, a.revenue AS revenue_as_of, a.orders AS orders_as_of, a.quantity AS quantity_as_of,
         b.revenue, b.orders, b.quantity
  FROM (SELECT * FROM ({DAILY_METRICS_AS_OF_SQL}) WHERE day < DATE '2025-07-01') a
  FULL JOIN (SELECT * FROM ({DAILY}) WHERE day < DATE '2025-07-01') b USING (day)
  WHERE a.revenue IS DISTINCT FROM b.revenue OR a.orders IS DISTINCT FROM b.orders
     OR a.quantity IS DISTINCT FROM b.quantity"""
FLAG_CHANGES_AFTER_LATE_LINES_SQL = f"""
  SELECT day, coalesce(a.any_anomaly, false) AS flagged_as_of, coalesce(b.any_anomaly, false) AS flagged_final
  FROM ({_scored(DAILY_METRICS_AS_OF_SQL)}) a FULL JOIN ({SCORED}) b USING (day)
  WHERE day < DATE '2025-07-01' AND coalesce(a.any_anomaly, false) <> coalesce(b.any_anomaly, false)"""

# Landing drops -------------------------------------------------------------------------------

_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') IN {_TOKENS})"


def _present(c: str) -> str:
    return f"CASE WHEN NOT {_missing(c)} THEN {c} END"


_ISO = r"\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d"
_US = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d"


def _ts(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '{_ISO}') THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({t}, '{_US}') THEN try_strptime({t}, '%m/%d/%Y %H:%M') END")


def _num(c: str, rx: str, typ: str) -> str:
    t = f"trim({c}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '{rx}') THEN TRY_CAST({t} AS {typ}) END"


_Q = _num("quantity", r"[+-]?\d+", "BIGINT")
_P = _num("price", r"[+-]?\d+(\.\d+)?", "DOUBLE")
_CID = (r"CASE WHEN regexp_full_match(trim(customer_id, ' '), '\d+(\.0)?') "
        r"THEN TRY_CAST(regexp_replace(trim(customer_id, ' '), '\.0$', '') AS BIGINT) END")

_LATEST = """
  SELECT DISTINCT ON (file_name, line_no) l.*
  FROM landing_rows l
  JOIN (SELECT file_name, max(delivered_at) AS delivered_at FROM landing_rows GROUP BY 1) m
    USING (file_name, delivered_at)
  ORDER BY file_name, line_no"""

_CHECKED = f"""
  SELECT file_name, line_no, delivered_at,
         {_present('invoice')} AS invoice, {_present('stock_code')} AS stock_code,
         {_present('description')} AS description,
         CASE WHEN NOT {_missing('quantity')} THEN {_Q} END AS quantity,
         CASE WHEN NOT {_missing('invoice_date')} THEN {_ts('invoice_date')} END AS invoice_ts,
         CASE WHEN NOT {_missing('price')} THEN {_P} END AS price,
         CASE WHEN NOT {_missing('customer_id')} THEN {_CID} END AS customer_id,
         {_present('country')} AS country,
         CASE WHEN invoice = 'Invoice' AND invoice_date = 'InvoiceDate' THEN 'header'
              WHEN NOT {_missing('quantity')} AND {_Q} IS NULL THEN 'bad_quantity'
              WHEN NOT {_missing('invoice_date')} AND {_ts('invoice_date')} IS NULL THEN 'bad_invoice_date'
              WHEN NOT {_missing('price')} AND {_P} IS NULL THEN 'bad_price'
              WHEN NOT {_missing('customer_id')} AND {_CID} IS NULL THEN 'bad_customer_id'
         END AS reason,
         quantity AS raw_quantity, invoice_date AS raw_invoice_date, price AS raw_price,
         customer_id AS raw_customer_id
  FROM ({_LATEST})"""

LANDING_LATEST_DELIVERY_SQL = _LATEST
LANDING_INGEST_SQL = f"""
  SELECT file_name, line_no, delivered_at, invoice, stock_code, description, quantity, invoice_ts,
         price, customer_id, country FROM ({_CHECKED}) WHERE reason IS NULL"""
LANDING_QUARANTINE_SQL = f"""
  SELECT file_name, line_no, reason,
         CASE reason WHEN 'bad_quantity' THEN raw_quantity WHEN 'bad_invoice_date' THEN raw_invoice_date
                     WHEN 'bad_price' THEN raw_price WHEN 'bad_customer_id' THEN raw_customer_id END
           AS raw_value
  FROM ({_CHECKED}) WHERE reason IS NOT NULL"""
PARSE_TIMESTAMPS_SQL = f"""
  SELECT file_name, delivered_at, line_no, invoice_date,
         CASE WHEN NOT {_missing('invoice_date')} THEN {_ts('invoice_date')} END AS invoice_ts,
         {_missing('invoice_date')} OR {_ts('invoice_date')} IS NOT NULL AS ok
  FROM (SELECT DISTINCT ON (file_name, delivered_at, line_no) * FROM landing_rows)"""
LANDING_PROFILE_SQL = f"""
  WITH c AS (SELECT count(*) AS n,
    {', '.join(f"count_if({c} IS NULL) AS {c}_z" for c in ('file_name', 'delivered_at', 'line_no', 'invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price', 'customer_id', 'country'))},
    {', '.join(f"count_if({_missing(c)}) AS {c}_m" for c in ('file_name', 'invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price', 'customer_id', 'country'))}
    FROM landing_rows)
  {' UNION ALL '.join(
      f"SELECT '{c}' AS column_name, {c}_z::BIGINT AS n_null, {c + '_m' if c not in ('delivered_at', 'line_no') else c + '_z'}::BIGINT AS n_missing, "
      f"CASE WHEN n > 0 THEN round_even(100.0 * {c + '_m' if c not in ('delivered_at', 'line_no') else c + '_z'} / n, 1) END AS pct_missing FROM c"
      for c in ('file_name', 'delivered_at', 'line_no', 'invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price', 'customer_id', 'country'))}"""
LANDING_FILE_REPORT_SQL = f"""
  WITH d AS (SELECT file_name, count(DISTINCT delivered_at)::BIGINT AS n_deliveries,
                    max(delivered_at) AS latest_delivered_at FROM landing_rows GROUP BY 1),
  cur AS (SELECT l.* FROM landing_rows l JOIN d ON l.file_name = d.file_name
          AND l.delivered_at = d.latest_delivered_at),
  n AS (SELECT file_name, count(DISTINCT line_no)::BIGINT AS n_lines,
               (count(*) - count(DISTINCT line_no))::BIGINT AS n_repeated FROM cur GROUP BY 1),
  v AS (SELECT file_name, count_if(reason IS NULL)::BIGINT AS n_valid,
               count_if(reason IS NOT NULL)::BIGINT AS n_rejected FROM ({_CHECKED}) GROUP BY 1)
  SELECT file_name, n_deliveries, latest_delivered_at, n_lines, n_repeated, n_valid, n_rejected
  FROM d JOIN n USING (file_name) JOIN v USING (file_name)"""

# Subscriptions -------------------------------------------------------------------------------

CURRENT_SUBSCRIPTIONS_SQL = """
  SELECT * FROM alert_subscriptions
  QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) = 1"""
ALERT_OUTBOX_SQL = f"""
  SELECT subscription_id, coalesce(subject, '⚠️ Metric Anomaly Detected') AS subject,
         coalesce(sender, account) AS sender, recipient,
         CASE WHEN transport_ready AND recipient IS NOT NULL AND recipient <> '' THEN 'send'
              ELSE 'preview' END AS route
  FROM ({CURRENT_SUBSCRIPTIONS_SQL}) WHERE active"""

LANDING_MERGE_SQL = f"""
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country, loaded_at,
         NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM invoice_lines
  UNION ALL
  SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country,
         delivered_at AS loaded_at, file_name, line_no FROM ({LANDING_INGEST_SQL})"""

# The streams' final tables equal the batch results over every arrived line.
DAILY_METRICS_STREAM_SQL = DAILY
SCORES_STREAM_SQL = SCORED
COUNTRY_DAILY_STREAM_SQL = DAILY_METRICS_BY_COUNTRY_SQL
LANDING_STREAM_INGEST_SQL = LANDING_INGEST_SQL


def _list_z(m: str) -> str:
    frame = f"{m}_l[greatest(len({m}_l) - baseline_window + 1, 1):]"
    return f"""CASE WHEN {m} IS NULL OR list_count({frame}) < 3 THEN NULL
      WHEN list_min({frame}) < list_max({frame}) AND list_stddev_samp({frame}) > 0
        THEN ({m} - list_avg({frame})) / list_stddev_samp({frame})
      WHEN {m} > list_max({frame}) THEN 'inf'::DOUBLE
      WHEN {m} < list_min({frame}) THEN '-inf'::DOUBLE END"""


SUBSCRIPTION_SCORES_SQL = f"""
  WITH subs AS (SELECT * FROM ({CURRENT_SUBSCRIPTIONS_SQL}) WHERE active),
  days AS (
    SELECT s.subscription_id, CAST(l.invoice_ts AS DATE) AS day,
           coalesce(sum(l.quantity * l.price), 0)::DOUBLE AS revenue,
           count(DISTINCT l.invoice)::DOUBLE AS orders, coalesce(sum(l.quantity), 0)::DOUBLE AS quantity
    FROM subs s JOIN invoice_lines l
      ON s.series_kind = 'overall' OR (s.series_kind = 'country' AND l.country = s.series_value)
         OR (s.series_kind = 'stock_code' AND l.stock_code = s.series_value)
    WHERE {_SALE.replace('invoice', 'l.invoice').replace('price', 'l.price')} AND l.invoice_ts IS NOT NULL
    GROUP BY ALL),
  framed AS (
    SELECT d.*, s.baseline_window, s.threshold, list_distinct(s.metrics) AS watched,
           list(revenue) OVER w AS revenue_l, list(orders) OVER w AS orders_l,
           list(quantity) OVER w AS quantity_l
    FROM days d JOIN subs s USING (subscription_id)
    WINDOW w AS (PARTITION BY subscription_id, dayofweek(day) ORDER BY day
                 ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING)),
  scored AS (
    SELECT *, {_list_z('revenue')} AS revenue_z, {_list_z('orders')} AS orders_z,
           {_list_z('quantity')} AS quantity_z FROM framed),
  flagged AS (
    SELECT *, coalesce(round(abs(revenue_z), 9) >= threshold, false) AS revenue_f,
           coalesce(round(abs(orders_z), 9) >= threshold, false) AS orders_f,
           coalesce(round(abs(quantity_z), 9) >= threshold, false) AS quantity_f FROM scored)
  SELECT subscription_id, day, m AS metric,
         CASE m WHEN 'revenue' THEN revenue WHEN 'orders' THEN orders ELSE quantity END AS value,
         CASE m WHEN 'revenue' THEN revenue_z WHEN 'orders' THEN orders_z ELSE quantity_z END AS zscore,
         CASE m WHEN 'revenue' THEN revenue_f WHEN 'orders' THEN orders_f ELSE quantity_f END AS anomaly,
         (list_contains(watched, 'revenue') AND revenue_f) OR (list_contains(watched, 'orders') AND orders_f)
           OR (list_contains(watched, 'quantity') AND quantity_f) AS any_anomaly
  FROM flagged, unnest(watched) AS t(m)"""

_COLS = ("invoice", "stock_code", "description", "quantity", "invoice_ts", "price", "customer_id",
         "country", "loaded_at")
_TYPES = ("string", "string", "string", "bigint", "timestamp_ntz", "double", "bigint", "string",
          "timestamp")


def _pct(c: str) -> str:
    miss = f"count_if({c} IS NULL OR isnan({c}))" if c == "price" else f"count_if({c} IS NULL)"
    return f"CASE WHEN count(*) > 0 THEN printf('%.1f', round_even(100.0 * {miss} / count(*), 1)) END"


RAW_PROFILE_SQL = " UNION ALL ".join(
    ["SELECT 'structure' AS section, NULL::VARCHAR AS column_name, 'n_rows' AS measure, "
     "count(*)::VARCHAR AS value FROM invoice_lines",
     f"SELECT 'structure', NULL, 'n_columns', '{len(_COLS)}'"]
    + [f"SELECT 'structure', '{c}', 'position', '{i + 1}' UNION ALL "
       f"SELECT 'structure', '{c}', 'data_type', '{t}'" for i, (c, t) in enumerate(zip(_COLS, _TYPES))]
    + [f"SELECT 'missing', '{c}', 'n_missing', "
       f"{'count_if(price IS NULL OR isnan(price))' if c == 'price' else f'count_if({c} IS NULL)'}::VARCHAR "
       f"FROM invoice_lines UNION ALL SELECT 'missing', '{c}', 'pct_missing', {_pct(c)} FROM invoice_lines"
       for c in _COLS]
    + ["SELECT 'date_range', NULL, 'first_ts', strftime(min(invoice_ts), '%Y-%m-%d %H:%M:%S') FROM invoice_lines",
       "SELECT 'date_range', NULL, 'last_ts', strftime(max(invoice_ts), '%Y-%m-%d %H:%M:%S') FROM invoice_lines",
       "SELECT 'quality', NULL, 'negative_quantity', count_if(quantity < 0)::VARCHAR FROM invoice_lines",
       "SELECT 'quality', NULL, 'cancelled', count_if(starts_with(invoice, 'C'))::VARCHAR FROM invoice_lines",
       "SELECT 'quality', NULL, 'zero_price', count_if(price = 0)::VARCHAR FROM invoice_lines",
       "SELECT 'quality', NULL, 'negative_price', count_if(price < 0)::VARCHAR FROM invoice_lines"])

FLAG_RATE_BY_WEEKDAY_SQL = f"""
  SELECT a.day_of_week, count(*)::BIGINT AS total_days, count_if(a.any_anomaly)::BIGINT AS flagged_days,
         count_if(a.any_anomaly) / count(*) AS flag_rate,
         count_if(b.any_anomaly)::BIGINT AS plain_flagged_days,
         count_if(b.any_anomaly) / count(*) AS plain_flag_rate
  FROM ({SCORED}) a JOIN ({_PLAIN}) b USING (day) GROUP BY a.day_of_week"""


def _flagged_top(key: str) -> str:
    return f"""
  SELECT day, rank::INTEGER AS rank, {key}, revenue,
         CASE WHEN day_revenue <> 0 THEN revenue / day_revenue END AS share
  FROM (SELECT c.day, c.{key}, c.revenue, f.revenue AS day_revenue,
               row_number() OVER (PARTITION BY c.day ORDER BY c.revenue DESC, c.{key} NULLS LAST) AS rank
        FROM ({_daily(key)}) c JOIN ({SCORED}) f ON f.day = c.day AND f.any_anomaly)
  WHERE rank <= 5"""


FLAGGED_DAY_TOP_PRODUCTS_SQL = _flagged_top("stock_code")
FLAGGED_DAY_TOP_COUNTRIES_SQL = _flagged_top("country")

_RELATIVE = ", ".join(
    f"CASE WHEN avg({m}) OVER recent > 0 THEN round({m} / avg({m}) OVER recent, 9) END AS {m}"
    for m in ("revenue", "orders", "quantity"))
GROWTH_ADJUSTED_SCORES_SQL = f"""
  SELECT g.day, g.day_of_week, g.revenue AS revenue_relative, g.orders AS orders_relative,
         g.quantity AS quantity_relative, g.revenue_zscore, g.revenue_anomaly, g.orders_zscore,
         g.orders_anomaly, g.quantity_zscore, g.quantity_anomaly, g.any_anomaly,
         p.any_anomaly AND NOT g.any_anomaly AS growth_only
  FROM ({_scored(f"""SELECT day, {_RELATIVE} FROM ({DAILY}) WINDOW recent AS (
      ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)""")}) g
  JOIN ({SCORED}) p USING (day)"""

_SHOCKED = " OR ".join(
    f"coalesce(round(abs({_z(m).replace(f'{m} ', f'({m} * factor) ').replace(f'({m} -', f'({m} * factor -')}), 9)"
    " >= threshold, false)" for m in ("revenue", "orders", "quantity"))
SHOCK_DETECTION_GRID_SQL = f"""
  WITH daily AS ({DAILY}), stats AS (""" + " UNION ALL ".join(f"""
    SELECT *, {w} AS baseline_window, row_number() OVER (PARTITION BY dayofweek(day) ORDER BY day) AS place,
           {_stats('revenue')}, {_stats('orders')}, {_stats('quantity')} FROM daily
    WINDOW w AS (PARTITION BY dayofweek(day) ORDER BY day ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"""
    for w in (4, 8, 12)) + f""")
  SELECT baseline_window::INTEGER AS baseline_window, threshold, factor, count(*)::BIGINT AS scored_days,
         count_if({_SHOCKED})::BIGINT AS caught_days, count_if({_SHOCKED}) / count(*) AS catch_rate
  FROM stats, (SELECT unnest([2.0, 2.5, 3.0, 3.5]::DOUBLE[]) AS threshold),
       (SELECT unnest([0.25, 0.5, 1.0, 1.5, 2.0, 3.0]::DOUBLE[]) AS factor)
  WHERE place > 3 GROUP BY ALL"""

FLAGGED_DAY_REVENUE_DRIVERS_SQL = f"""
  WITH flagged AS (SELECT day, pattern FROM ({_PATTERNED})),
  ranked AS (SELECT day, row_number() OVER (PARTITION BY dayofweek(day) ORDER BY day) AS place FROM ({DAILY})),
  base AS (SELECT f.day, b.day AS base_day, count(*) OVER (PARTITION BY f.day) AS n
           FROM flagged f JOIN ranked r USING (day)
           JOIN ranked b ON dayofweek(b.day) = dayofweek(f.day) AND b.place BETWEEN r.place - 8 AND r.place - 1),
  product AS (SELECT CAST(invoice_ts AS DATE) AS day, stock_code, sum(quantity * price) AS r, sum(quantity) AS q
              FROM invoice_lines WHERE {_SALE} AND invoice_ts IS NOT NULL AND quantity * price IS NOT NULL
              GROUP BY ALL),
  sides AS (SELECT day, stock_code, sum(r1) AS r1, sum(q1) AS q1, sum(r0) AS r0, sum(q0) AS q0 FROM (
              SELECT day, stock_code, r AS r1, q AS q1, 0 AS r0, 0 AS q0 FROM flagged JOIN product USING (day)
              UNION ALL
              SELECT base.day, stock_code, 0, 0, r / n, q / n FROM base JOIN product p ON p.day = base_day)
            GROUP BY ALL),
  total AS (SELECT day, sum(r1) AS r1, sum(q1) AS q1, sum(r0) AS r0, sum(q0) AS q0,
                   coalesce(sum(r1 - q1 * r0 / q0) FILTER (q1 > 0 AND q0 > 0), 0) AS price FROM sides GROUP BY day)
  SELECT day, pattern, r1 AS revenue, r0 AS baseline_revenue,
         CASE WHEN q0 > 0 THEN round((q1 - q0) * r0 / q0, 4) END AS volume_effect,
         CASE WHEN q0 > 0 THEN round(price, 4) END AS price_effect,
         CASE WHEN q0 > 0 THEN round(r1 - r0 - (q1 - q0) * r0 / q0 - price, 4) END AS mix_effect
  FROM flagged JOIN total USING (day)"""

_SERIES_DAYS = f"""
  SELECT 'overall' AS series_kind, NULL::VARCHAR AS series_value, * FROM ({DAILY})
  UNION ALL SELECT 'country', * FROM ({_daily('country')})
  UNION ALL SELECT 'stock_code', * FROM ({_daily('stock_code')})"""
ALERT_EPISODES_SQL = f"""
  WITH days AS ({_SERIES_DAYS}),
  base AS (SELECT series_kind, series_value, day, revenue - avg(revenue) OVER (
             PARTITION BY series_kind, series_value, dayofweek(day) ORDER BY day
             ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS excess FROM days),
  scored AS ({_scored("SELECT * FROM days", "series_kind, series_value")}),
  placed AS (SELECT *, row_number() OVER all_days - row_number() OVER like_days AS island FROM scored
             WINDOW all_days AS (PARTITION BY series_kind, series_value ORDER BY day),
                    like_days AS (PARTITION BY series_kind, series_value, any_anomaly ORDER BY day)),
  flagged AS (SELECT p.*, b.excess, row_number() OVER (PARTITION BY p.series_kind, p.series_value ORDER BY p.day) AS n
              FROM placed p JOIN base b ON p.series_kind = b.series_kind AND p.day = b.day
                AND p.series_value IS NOT DISTINCT FROM b.series_value WHERE any_anomaly),
  peaks AS (SELECT series_kind, series_value, island, day, metric, z, row_number() OVER (
              PARTITION BY series_kind, series_value, island ORDER BY round(abs(z), 9) DESC, day, place) AS rank
            FROM (SELECT *, unnest(['revenue', 'orders', 'quantity']) AS metric, unnest([1, 2, 3]) AS place,
                         unnest([revenue_zscore, orders_zscore, quantity_zscore]) AS z FROM flagged) WHERE z IS NOT NULL),
  runs AS (SELECT series_kind, series_value, island, min(day) AS first_day, max(day) AS last_day,
                  count(*)::BIGINT AS n_days, round(sum(excess), 6) AS excess_revenue,
                  bool_or(day IN (SELECT day FROM scored WHERE series_kind = 'overall' AND any_anomaly)) AS also_overall
           FROM flagged GROUP BY ALL)
  SELECT r.* EXCLUDE (island), p.day AS peak_day, p.metric AS peak_metric, p.z AS peak_zscore
  FROM runs r JOIN peaks p ON p.rank = 1 AND r.island = p.island AND r.series_kind = p.series_kind
    AND r.series_value IS NOT DISTINCT FROM p.series_value"""

_SALE_HOURS = f"""
  SELECT CAST(invoice_ts AS DATE) AS day, hour(invoice_ts) AS h, invoice, quantity, price
  FROM invoice_lines WHERE {_SALE} AND invoice_ts IS NOT NULL"""
INTRADAY_ALERTS_SQL = f"""
  WITH sold AS ({_SALE_HOURS}),
  running AS (SELECT d.day, t.hour, coalesce(sum(quantity * price), 0)::DOUBLE AS revenue,
                     count(DISTINCT invoice)::BIGINT AS orders, coalesce(sum(quantity), 0)::BIGINT AS quantity
              FROM (SELECT DISTINCT day FROM sold) d CROSS JOIN (SELECT unnest(range(24))::INTEGER AS hour) t
              LEFT JOIN sold s ON s.day = d.day AND s.h <= t.hour GROUP BY ALL)
  SELECT day, hour, revenue, orders, quantity,
         concat_ws(',', CASE WHEN revenue_anomaly THEN 'revenue' END, CASE WHEN orders_anomaly THEN 'orders' END,
                   CASE WHEN quantity_anomaly THEN 'quantity' END) AS flagged_metrics,
         day IN (SELECT day FROM ({SCORED}) WHERE any_anomaly) AS confirmed
  FROM ({_scored("SELECT * FROM running", "hour")}) WHERE any_anomaly"""

_ISSUES = {f"missing.{c}": f"{c} IS NULL OR isnan({c})" if c == "price" else f"{c} IS NULL" for c in _COLS} | {
    "negative_quantity": "quantity < 0", "cancelled": "starts_with(invoice, 'C')",
    "zero_price": "price = 0", "negative_price": "price < 0"}
_FEED = "WITH marked AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM invoice_lines)" + "".join(
    f" SELECT day, '{name}' AS metric, round(count_if({holds}) / count(*), 9) AS value FROM marked GROUP BY day UNION ALL"
    for name, holds in _ISSUES.items()) + """
  SELECT day, 'n_lines', count(*)::DOUBLE FROM marked GROUP BY day UNION ALL
  SELECT day, 'repeated', round(sum(n - 1) / sum(n), 9)
  FROM (SELECT COLUMNS(*), count(*) AS n FROM marked GROUP BY ALL) GROUP BY day"""
FEED_QUALITY_SCORES_SQL = f"""
  SELECT day AS load_day, metric, value, {_z('value')} AS zscore,
         coalesce(round(abs({_z('value')}), 9) >= 2.5, false) AS anomaly
  FROM (SELECT *, {_stats('value')} FROM ({_FEED})
        WINDOW w AS (PARTITION BY metric, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))"""

FLAGGED_DAY_CUSTOMER_GROUPS_SQL = f"""
  WITH sold AS (SELECT *, CAST(invoice_ts AS DATE) AS day FROM invoice_lines
                WHERE {_SALE} AND invoice_ts IS NOT NULL),
  known AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'guest'
                           WHEN day = min(day) OVER (PARTITION BY customer_id) THEN 'new' ELSE 'returning' END AS g FROM sold),
  figures AS (SELECT d.day, t.customer_group, count(DISTINCT customer_id)::BIGINT AS customers,
                     count(DISTINCT invoice)::BIGINT AS orders, coalesce(sum(quantity), 0)::BIGINT AS quantity,
                     coalesce(sum(quantity * price), 0)::DOUBLE AS revenue
              FROM (SELECT DISTINCT day FROM sold) d
              CROSS JOIN (SELECT unnest(['guest', 'new', 'returning']) AS customer_group) t
              LEFT JOIN known k ON k.day = d.day AND k.g = t.customer_group GROUP BY ALL),
  based AS (SELECT *, avg(customers) OVER w AS baseline_customers, avg(orders) OVER w AS baseline_orders,
                   avg(quantity) OVER w AS baseline_quantity, avg(revenue) OVER w AS baseline_revenue FROM figures
            WINDOW w AS (PARTITION BY customer_group, dayofweek(day) ORDER BY day
                         ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
  SELECT based.*, pattern FROM based JOIN ({ANOMALY_PATTERN_SQL}) USING (day)"""

# All columns but the summaries, whose wording is free.
ALERT_RUN_REPLAY_SQL = f"""
  WITH loads AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM invoice_lines),
  runs AS (SELECT load_date AS run_date, row_number() OVER (ORDER BY load_date) AS n
           FROM (SELECT DISTINCT load_date FROM loads WHERE load_date IS NOT NULL)),
  seen AS (SELECT run_date, CAST(invoice_ts AS DATE) AS day, coalesce(sum(quantity * price), 0)::DOUBLE AS revenue,
                  count(DISTINCT invoice)::BIGINT AS orders, coalesce(sum(quantity), 0)::BIGINT AS quantity
           FROM runs JOIN loads ON load_date <= run_date WHERE {_SALE} AND invoice_ts IS NOT NULL GROUP BY ALL),
  flagged AS (SELECT n, day, concat_ws(',', CASE WHEN revenue_anomaly THEN 'revenue' END,
                     CASE WHEN orders_anomaly THEN 'orders' END, CASE WHEN quantity_anomaly THEN 'quantity' END) AS names
              FROM ({_scored("SELECT * FROM seen", "run_date")}) JOIN runs USING (run_date) WHERE any_anomaly)
  SELECT run_date, coalesce(now.day, before.day) AS day, CASE WHEN now.day IS NULL THEN 'withdrawn' ELSE 'new' END AS change,
         now.names AS flagged_metrics
  FROM flagged now FULL JOIN (SELECT n + 1 AS n, day FROM flagged) before ON now.n = before.n AND now.day = before.day
  JOIN runs ON runs.n = coalesce(now.n, before.n) WHERE now.day IS NULL OR before.day IS NULL"""
