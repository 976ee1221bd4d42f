"""Reference SQL for the batch queries, written for DuckDB.

Each constant states, in plain SQL over the source tables (registered as
views under their own names), what one query returns.  The test suite runs
them in DuckDB and compares the results with the Spark jobs, so every rule of
typing, deduplication, masking, rounding and NULL handling is checked by a
second, independent engine.  Run them with the session time zone set to UTC.
Clock columns (``processed_at``, ``processing_timestamp``) are not stated.
"""

# Typing rules of bronze text, as a CTE named ``typed``.
_TYPED_CTE = r"""
typed AS (
  SELECT id, event_id, user_id, session_id, product_id, event_type,
    CASE WHEN regexp_matches(trim(quantity, ' '), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS quantity,
    CASE WHEN unit_price = 'NaN' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_matches(unit_price, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price,
    CASE WHEN regexp_matches(event_timestamp,
           '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
         THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                            THEN event_timestamp ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) END
      AS event_timestamp,
    campaign, _rescued_data, _ingested_at, _source_file
  FROM {source}
)"""

# Masked user dimension, as a CTE named ``masked``.
_MASKED_CTE = r"""
masked AS (
  SELECT user_id,
    left(full_name, 1) || '***' AS full_name,
    CASE WHEN position('@' IN email) > 0
         THEN substring(split_part(email, '@', 1), 1, 2) || '***@' || split_part(email, '@', 2) END AS email,
    '****-****-****-' || right(credit_card_num, 4) AS credit_card_num,
    CASE WHEN len(string_split(ip_address, '.')) >= 4
         THEN split_part(ip_address, '.', 1) || '.XXX.XXX.' || split_part(ip_address, '.', 4) END AS ip_address
  FROM dim_users
)"""

# First arrival per event_id of bronze, as a CTE named ``first_rows``.
_FIRST_CTE = r"""
first_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY _ingested_at, _source_file, TRY_CAST(id AS BIGINT),
               id NULLS FIRST, user_id NULLS FIRST, session_id NULLS FIRST, product_id NULLS FIRST,
               event_type NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
               event_timestamp NULLS FIRST, campaign NULLS FIRST, _rescued_data NULLS FIRST) AS rn
    FROM bronze_events) WHERE rn = 1
)"""

# Deduplicated, enriched, typed rows with a pass flag, as CTE ``candidates``.
_CANDIDATES = (
    "WITH "
    + _FIRST_CTE
    + ","
    + _TYPED_CTE.replace("{source}", "first_rows")
    + ","
    + _MASKED_CTE
    + r""",
candidates AS (
  SELECT t.event_id, t.id, t.user_id, t.session_id, t.product_id, t.event_type, t.quantity,
         t.unit_price, t.event_timestamp, t.campaign, t._rescued_data, t._ingested_at, t._source_file,
         m.full_name, m.email, m.credit_card_num, m.ip_address,
         coalesce(t.quantity > 0, false) AS ok_quantity,
         coalesce(t.unit_price > 0, false) AS ok_unit_price,
         t.user_id IS NOT NULL AS ok_user_id,
         t.event_id IS NOT NULL AS ok_event_id,
         t.product_id IS NOT NULL AS ok_product_id,
         t.event_timestamp IS NOT NULL AS ok_event_timestamp
  FROM typed t LEFT JOIN masked m ON t.user_id = m.user_id
),
silver AS (
  SELECT * EXCLUDE (ok_quantity, ok_unit_price, ok_user_id, ok_event_id, ok_product_id, ok_event_timestamp)
  FROM candidates
  WHERE ok_quantity AND ok_unit_price AND ok_user_id AND ok_event_id AND ok_product_id AND ok_event_timestamp
),
dated AS (
  SELECT *, CAST(event_timestamp AS DATE) AS event_date,
    CASE WHEN isnan(unit_price) THEN NULL
         ELSE CAST(ROUND(quantity * CAST(unit_price AS DECIMAL(30,6)), 2) AS DECIMAL(18,2)) END AS revenue
  FROM silver
)
"""
)


def _half_up(total: str, count: str, scale: int) -> str:
    """DuckDB text of total / count rounded half up to ``scale`` places (total >= 0)."""
    unit = 10**scale
    return (
        f"CAST((CAST({total} * {unit} AS HUGEINT) * 2 + {count}) // (2 * {count}) AS DECIMAL(38,0))"
        f" / {unit}"
    )


TYPED_BRONZE_EVENTS_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + " SELECT * FROM typed"

MASKED_USERS_SQL = "WITH " + _MASKED_CTE + " SELECT * FROM masked"

MASK_USER_IDS_SQL = "SELECT user_id, 'USR_***' || right(user_id, 2) AS masked_user_id FROM dim_users"

DEDUP_EVENTS_BATCH_SQL = (
    "WITH " + _FIRST_CTE + " SELECT id, event_id, user_id, session_id, product_id, event_type, quantity,"
    " unit_price, event_timestamp, campaign, _rescued_data, _ingested_at, _source_file FROM first_rows"
)

SILVER_CLICKSTREAM_BATCH_SQL = _CANDIDATES + " SELECT * EXCLUDE (event_date, revenue) FROM dated"

DAILY_USER_METRICS_SQL = _CANDIDATES + f"""
SELECT event_date, user_id, count(*) AS total_events,
  count(*) FILTER (WHERE event_type = 'view') AS view_count,
  count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
  CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
  CAST({_half_up('sum(revenue)', 'count(revenue)', 2)} AS DECIMAL(18,2)) AS avg_order_value,
  max(revenue) AS max_order_value,
  count(DISTINCT product_id) AS unique_products_viewed,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT session_id) AS session_count,
  min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
  CAST(CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0
       ELSE {_half_up("count(*) FILTER (WHERE event_type = 'purchase')", "count(*) FILTER (WHERE event_type = 'view')", 4)}
       END AS DECIMAL(14,4)) AS conversion_rate
FROM dated WHERE event_date IS NOT NULL AND user_id IS NOT NULL
GROUP BY event_date, user_id
"""

DAILY_PRODUCT_METRICS_SQL = _CANDIDATES + f"""
SELECT event_date, product_id,
  count(*) FILTER (WHERE event_type = 'view') AS view_count,
  count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
  CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
  CAST({_half_up('sum(revenue)', 'count(revenue)', 2)} AS DECIMAL(18,2)) AS avg_revenue_per_event,
  CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
  CAST({_half_up('sum(CASE WHEN NOT isnan(unit_price) THEN CAST(unit_price AS DECIMAL(30,6)) END)',
                 'count(CASE WHEN NOT isnan(unit_price) THEN 1 END)', 2)} AS DECIMAL(18,2)) AS avg_unit_price,
  count(DISTINCT user_id) AS unique_users,
  count(DISTINCT session_id) AS unique_sessions,
  CAST(CASE WHEN count(*) FILTER (WHERE event_type = 'cart') = 0 THEN 0
       ELSE {_half_up("count(*) FILTER (WHERE event_type = 'purchase')", "count(*) FILTER (WHERE event_type = 'cart')", 4)}
       END AS DECIMAL(14,4)) AS cart_to_purchase_rate,
  CAST(CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0
       ELSE {_half_up("count(*) FILTER (WHERE event_type = 'purchase')", "count(*) FILTER (WHERE event_type = 'view')", 4)}
       END AS DECIMAL(14,4)) AS view_to_purchase_rate
FROM dated WHERE event_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY event_date, product_id
"""

DATA_QUALITY_REPORT_SQL = _CANDIDATES + """
SELECT rule, 'drop' AS action, count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed
FROM (
  SELECT 'valid_quantity' AS rule, ok_quantity AS ok FROM candidates UNION ALL
  SELECT 'valid_unit_price', ok_unit_price FROM candidates UNION ALL
  SELECT 'valid_user_id', ok_user_id FROM candidates UNION ALL
  SELECT 'valid_event_id', ok_event_id FROM candidates UNION ALL
  SELECT 'valid_product_id', ok_product_id FROM candidates UNION ALL
  SELECT 'valid_event_timestamp', ok_event_timestamp FROM candidates)
GROUP BY rule
"""

DAILY_ACTIVE_USERS_SQL = _CANDIDATES + """
SELECT event_date, count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions,
  count(*) AS events, count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchasers
FROM dated GROUP BY event_date
"""

DAILY_FUNNEL_SUMMARY_SQL = _CANDIDATES + f"""
SELECT event_date,
  count(*) FILTER (WHERE event_type = 'view') AS view_count,
  count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase')) AS other_count,
  CAST(CASE WHEN count(*) FILTER (WHERE event_type = 'view') = 0 THEN 0
       ELSE {_half_up("count(*) FILTER (WHERE event_type = 'cart')", "count(*) FILTER (WHERE event_type = 'view')", 4)}
       END AS DECIMAL(14,4)) AS view_to_cart_rate,
  CAST(CASE WHEN count(*) FILTER (WHERE event_type = 'cart') = 0 THEN 0
       ELSE {_half_up("count(*) FILTER (WHERE event_type = 'purchase')", "count(*) FILTER (WHERE event_type = 'cart')", 4)}
       END AS DECIMAL(14,4)) AS cart_to_purchase_rate
FROM dated GROUP BY event_date
"""

SESSION_SUMMARY_SQL = _CANDIDATES + """
SELECT session_id, min(user_id) AS user_id, min(event_timestamp) AS start_time, max(event_timestamp) AS end_time,
  CAST(floor((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000) AS BIGINT) AS duration_seconds,
  count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views,
  count(*) FILTER (WHERE event_type = 'cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue,
  count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted,
  count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
    AS abandoned_cart
FROM dated GROUP BY session_id
"""

USER_LIFETIME_SUMMARY_SQL = _CANDIDATES + """
SELECT user_id, min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
  count(DISTINCT event_date) AS active_days, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS lifetime_revenue,
  CAST(sum(revenue) FILTER (WHERE event_type = 'purchase') AS DECIMAL(28,2)) AS purchase_revenue
FROM dated GROUP BY user_id
"""

HOURLY_EVENT_COUNTS_SQL = _CANDIDATES + """
SELECT date_trunc('hour', event_timestamp) AS window_start,
  date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
  event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM dated GROUP BY 1, 2, 3
"""

CAMPAIGN_DAILY_REVENUE_SQL = _CANDIDATES + """
SELECT event_date, campaign, count(*) AS purchases, count(DISTINCT user_id) AS purchasers,
  CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM dated WHERE event_type = 'purchase' GROUP BY event_date, campaign
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _CANDIDATES + """
SELECT event_date, CAST(rnk AS INTEGER) AS rank, product_id, total_revenue FROM (
  SELECT event_date, product_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
    row_number() OVER (PARTITION BY event_date ORDER BY sum(revenue) DESC NULLS LAST, product_id ASC) AS rnk
  FROM dated GROUP BY event_date, product_id) WHERE rnk <= 10
"""

REJECTED_EVENTS_SQL = _CANDIDATES + """
SELECT event_id, _source_file, id, list_sort(list_filter([
    CASE WHEN NOT ok_event_id THEN 'valid_event_id' END,
    CASE WHEN NOT ok_event_timestamp THEN 'valid_event_timestamp' END,
    CASE WHEN NOT ok_product_id THEN 'valid_product_id' END,
    CASE WHEN NOT ok_quantity THEN 'valid_quantity' END,
    CASE WHEN NOT ok_unit_price THEN 'valid_unit_price' END,
    CASE WHEN NOT ok_user_id THEN 'valid_user_id' END], lambda x: x IS NOT NULL)) AS failed_rules
FROM candidates
WHERE NOT (ok_quantity AND ok_unit_price AND ok_user_id AND ok_event_id AND ok_product_id AND ok_event_timestamp)
"""

PRODUCT_PURCHASE_SUMMARY_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + f"""
SELECT product_id, event_type, count(DISTINCT session_id) AS unique_sessions,
  CAST(sum(quantity) AS BIGINT) AS total_qty,
  CASE WHEN bool_or(isnan(unit_price)) THEN CAST('NaN' AS DOUBLE)
       ELSE CAST({_half_up('sum(CAST(CASE WHEN NOT isnan(unit_price) THEN unit_price END AS DECIMAL(30,6)))',
                           'count(unit_price)', 2)} AS DOUBLE) END
    AS avg_unit_price
FROM typed WHERE product_id IN ('PROD_10', 'PROD_25', 'PROD_50') AND event_type = 'purchase'
GROUP BY product_id, event_type
"""

USER_SPEND_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + "," + _MASKED_CTE + """
SELECT t.user_id, any_value(m.email) AS email, count(t.event_id) AS total_user_events,
  max(t.event_timestamp) AS latest_event_timestamp,
  CASE WHEN bool_or(t.event_type = 'purchase' AND t.quantity IS NOT NULL AND isnan(t.unit_price))
       THEN CAST('NaN' AS DOUBLE)
       ELSE CAST(ROUND(sum(CASE WHEN t.event_type = 'purchase'
                                THEN t.quantity * CAST(CASE WHEN NOT isnan(t.unit_price) THEN t.unit_price END AS DECIMAL(30,6))
                                ELSE 0 END), 2) AS DOUBLE) END
    AS total_spend
FROM typed t JOIN masked m ON t.user_id = m.user_id
GROUP BY t.user_id
"""

TOP_USERS_BY_ACTIVITY_SQL = """
SELECT CAST(rnk AS INTEGER) AS rank, user_id, events, share FROM (
  SELECT user_id, count(*) AS events,
    count(*) / (SELECT count(*) FROM bronze_events) AS share,
    row_number() OVER (ORDER BY count(*) DESC, user_id ASC) AS rnk
  FROM bronze_events WHERE user_id IS NOT NULL GROUP BY user_id) WHERE rnk <= 100
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS row_count, count(DISTINCT _source_file) AS file_count,
  count(DISTINCT (user_id, session_id, product_id, event_type, quantity, unit_price, event_timestamp)) > 1
    AS conflicting
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

ORPHAN_USER_EVENTS_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + """
SELECT user_id, count(*) AS row_count, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM typed WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dim_users WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

CAST_FAILURE_REPORT_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + """,
pairs AS (
  SELECT b.quantity AS rq, t.quantity AS tq, b.unit_price AS rp, t.unit_price AS tp,
         b.event_timestamp AS rt, t.event_timestamp AS tt
  FROM (SELECT row_number() OVER () AS k, * FROM bronze_events) b
  JOIN (SELECT row_number() OVER () AS k, * FROM typed) t USING (k))
SELECT column_name, raw_value, count(*) AS row_count FROM (
  SELECT 'quantity' AS column_name, rq AS raw_value FROM pairs WHERE rq IS NOT NULL AND tq IS NULL
  UNION ALL SELECT 'unit_price', rp FROM pairs WHERE rp IS NOT NULL AND tp IS NULL
  UNION ALL SELECT 'event_timestamp', rt FROM pairs WHERE rt IS NOT NULL AND tt IS NULL)
GROUP BY column_name, raw_value
"""

RESCUED_FIELD_COUNTS_SQL = """
SELECT field_name, count(*) AS row_count FROM (
  SELECT unnest(CASE WHEN json_valid(_rescued_data) AND json_type(_rescued_data) = 'OBJECT'
                     THEN list_distinct(json_keys(_rescued_data)) ELSE ['_unparsed'] END) AS field_name
  FROM bronze_events WHERE _rescued_data IS NOT NULL)
GROUP BY field_name
"""

MASK_FAILURES_SQL = """
SELECT user_id, 'email' AS column_name, CAST(length(email) AS INTEGER) AS raw_length
FROM dim_users WHERE email IS NOT NULL AND position('@' IN email) = 0
UNION ALL
SELECT user_id, 'ip_address', CAST(length(ip_address) AS INTEGER)
FROM dim_users WHERE ip_address IS NOT NULL AND len(string_split(ip_address, '.')) < 4
"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + """,
files AS (
  SELECT _source_file, min(_ingested_at) AS _ingested_at, max(event_timestamp) AS max_ts, count(*) AS total_rows
  FROM typed GROUP BY _source_file),
marks AS (
  SELECT *, max(max_ts) OVER (ORDER BY _ingested_at, _source_file
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 MINUTE AS watermark
  FROM files)
SELECT m._source_file, m._ingested_at, m.watermark, m.total_rows,
  count(*) FILTER (WHERE t.event_timestamp IS NOT NULL AND t.event_timestamp <= m.watermark) AS late_rows
FROM marks m JOIN typed t USING (_source_file)
GROUP BY m._source_file, m._ingested_at, m.watermark, m.total_rows
"""

INGEST_FILE_AUDIT_SQL = _CANDIDATES + """
SELECT b._source_file, b.bronze_rows, b.bronze_rows - coalesce(c.kept, 0) AS duplicate_rows,
  coalesce(c.kept, 0) - coalesce(c.silver_rows, 0) AS rejected_rows, coalesce(c.silver_rows, 0) AS silver_rows
FROM (SELECT _source_file, count(*) AS bronze_rows FROM bronze_events GROUP BY 1) b
LEFT JOIN (SELECT _source_file, count(*) AS kept,
                  count(*) FILTER (WHERE ok_quantity AND ok_unit_price AND ok_user_id AND ok_event_id
                                   AND ok_product_id AND ok_event_timestamp) AS silver_rows
           FROM candidates GROUP BY 1) c USING (_source_file)
"""

# ---------------------------------------------------------------- versions

_COMMITS = "(SELECT DISTINCT ON (table_name, version) * FROM table_commits)"

TABLE_HISTORY_SQL = f"""
SELECT version, committed_at AS timestamp, operation FROM {_COMMITS} WHERE table_name = 'silver_clickstream'
"""

LATEST_COMMIT_PER_TABLE_SQL = f"""
SELECT table_name, version AS latest_version, committed_at, operation, num_rows FROM {_COMMITS} c
WHERE version = (SELECT max(version) FROM table_commits t WHERE t.table_name = c.table_name)
"""

COMMIT_ORDER_ANOMALIES_SQL = f"""
SELECT c.table_name, c.version, c.committed_at, p.committed_at AS previous_committed_at
FROM {_COMMITS} c JOIN {_COMMITS} p ON p.table_name = c.table_name AND p.version = c.version - 1
WHERE c.committed_at < p.committed_at
"""

ROLLBACK_VERSION_SQL = """
SELECT user_id, full_name, email, credit_card_num, ip_address FROM user_snapshots WHERE version = 1
"""

ROLLBACK_TIMESTAMP_SQL = f"""
WITH v AS (SELECT max(version) AS v FROM {_COMMITS}
           WHERE table_name = 'dim_users' AND committed_at <= TIMESTAMPTZ '2025-06-15 00:00:00+00')
SELECT v.v AS resolved_version, s.user_id, s.full_name, s.email, s.credit_card_num, s.ip_address
FROM user_snapshots s JOIN v ON s.version = v.v
"""

_SNAP = "SELECT DISTINCT user_id, full_name, email, credit_card_num, ip_address FROM user_snapshots WHERE version = "

USER_CHANGE_FEED_SQL = f"""
WITH o AS ({_SNAP}1), n AS ({_SNAP}2),
oo AS (SELECT * FROM o EXCEPT SELECT * FROM n), no AS (SELECT * FROM n EXCEPT SELECT * FROM o)
SELECT CASE WHEN user_id IN (SELECT user_id FROM o) THEN 'update_postimage' ELSE 'insert' END AS change_type, *
FROM no
UNION ALL
SELECT CASE WHEN user_id IN (SELECT user_id FROM n) THEN 'update_preimage' ELSE 'delete' END, * FROM oo
"""

APPLY_USER_CHANGES_SQL = f"{_SNAP}2"

USER_HISTORY_INTERVALS_SQL = f"""
WITH v AS (SELECT version, committed_at, row_number() OVER (ORDER BY version) AS ord
           FROM {_COMMITS} WHERE table_name = 'dim_users'),
r AS (SELECT DISTINCT s.version, s.user_id, s.full_name, s.email, s.credit_card_num, s.ip_address, v.ord
      FROM user_snapshots s JOIN v USING (version)),
g AS (SELECT *, ord - row_number() OVER (
        PARTITION BY user_id, full_name, email, credit_card_num, ip_address ORDER BY ord) AS island FROM r),
runs AS (SELECT user_id, full_name, email, credit_card_num, ip_address, min(ord) AS f, max(ord) AS l
         FROM g GROUP BY user_id, full_name, email, credit_card_num, ip_address, island)
SELECT runs.user_id, runs.full_name, runs.email, runs.credit_card_num, runs.ip_address,
  vf.version AS first_version, vl.version AS last_version, vf.committed_at AS valid_from,
  vn.committed_at AS valid_to, vn.committed_at IS NULL AS is_current
FROM runs JOIN v vf ON vf.ord = runs.f JOIN v vl ON vl.ord = runs.l LEFT JOIN v vn ON vn.ord = runs.l + 1
"""

SNAPSHOT_USER_DIMENSION_SQL = f"""
SELECT (SELECT max(version) + 1 FROM {_COMMITS} WHERE table_name = 'dim_users') AS version,
  user_id, full_name, email, credit_card_num, ip_address FROM dim_users
"""

# ---------------------------------------------------------------- copies and backups

_BRONZE_COLUMNS = (
    "id, event_id, user_id, session_id, product_id, event_type, quantity, unit_price, event_timestamp,"
    " campaign, _rescued_data, _ingested_at, _source_file"
)
_MIRROR_COLUMNS = _BRONZE_COLUMNS.replace(" campaign,", "")

BACKUP_CREATE_SQL = f"SELECT {_BRONZE_COLUMNS} FROM bronze_events"
BACKUP_SYNC_SQL = BACKUP_CREATE_SQL
BACKUP_STREAM_REPLICATE_SQL = BACKUP_CREATE_SQL
CLUSTER_EVENTS_BY_USER_SQL = BACKUP_CREATE_SQL
WRITE_EVENTS_JSON_SQL = BACKUP_CREATE_SQL
BACKUP_RESTORE_SQL = f"SELECT {_MIRROR_COLUMNS} FROM bronze_mirror"

_SIGNED = f"""
signed AS (SELECT {_MIRROR_COLUMNS}, 1 AS s FROM bronze_events UNION ALL
           SELECT {_MIRROR_COLUMNS}, -1 FROM bronze_mirror),
d AS (SELECT {_MIRROR_COLUMNS}, sum(s) AS d FROM signed GROUP BY ALL HAVING sum(s) <> 0)
"""

BACKUP_CONTENT_DIFF_SQL = f"""
WITH {_SIGNED}
SELECT CASE WHEN d > 0 THEN 'source_only' ELSE 'backup_only' END AS side, {_MIRROR_COLUMNS}
FROM d, range(CAST(abs(d) AS BIGINT))
"""

BACKUP_FILE_DIFF_SQL = f"""
WITH {_SIGNED},
c AS (SELECT _source_file, count(*) FILTER (WHERE s > 0) AS source_rows, count(*) FILTER (WHERE s < 0) AS backup_rows
      FROM signed GROUP BY _source_file)
SELECT _source_file, source_rows, backup_rows,
  CASE WHEN backup_rows = 0 THEN 'missing_in_backup' WHEN source_rows = 0 THEN 'missing_in_source'
       WHEN _source_file IN (SELECT _source_file FROM d) THEN 'changed' ELSE 'same' END AS status
FROM c
"""

BACKUP_VERIFY_SQL = f"""
WITH {_SIGNED}
SELECT 'bronze_clickstream_events' AS table_name, 'bronze' AS layer,
  (SELECT count(*) FROM bronze_events) AS source_rows, (SELECT count(*) FROM bronze_mirror) AS backup_rows,
  false AS schema_match, (SELECT count(*) FROM d) = 0 AS content_match,
  CASE WHEN (SELECT count(*) FROM bronze_events) = (SELECT count(*) FROM bronze_mirror)
       THEN 'SCHEMA_DIFFERS' ELSE 'BOTH_DIFFER' END AS status
"""

BACKUP_LIST_SQL = """
SELECT 'bronze_clickstream_events' AS table_name, 'bronze' AS layer, 'OK' AS status,
  count(*) AS backup_rows, max(_ingested_at) AS last_data_at FROM bronze_mirror
UNION ALL SELECT 'silver_clickstream', 'silver', 'no backup', NULL, NULL
UNION ALL SELECT 'gold_daily_user_metrics', 'gold', 'no backup', NULL, NULL
UNION ALL SELECT 'gold_product_daily_metrics', 'gold', 'no backup', NULL, NULL
"""

STREAM_EVENT_TYPE_COUNTS_SQL = "WITH " + _TYPED_CTE.replace("{source}", "bronze_events") + """
SELECT CAST(event_timestamp AS DATE) AS event_date, event_type, count(*) AS events FROM typed GROUP BY ALL
"""

# ---------------------------------------------------------------- landing zone

_LINES = r"""
lines AS (
  SELECT *, CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
                 WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'json' ELSE 'malformed' END AS kind
  FROM landing_lines)
"""

MALFORMED_LANDING_LINES_SQL = "WITH " + _LINES + """
SELECT line_id, file_path, line_no, CAST(length(line) AS INTEGER) AS line_length FROM lines WHERE kind = 'malformed'
"""

LANDING_FILE_INVENTORY_SQL = "WITH " + _LINES + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_modified_at, file_path, line_no) AS rn
           FROM lines WHERE kind = 'json')
SELECT l.file_path, min(l.file_modified_at) AS file_modified_at, count(*) AS lines,
  count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'malformed') AS malformed_lines,
  count(*) FILTER (WHERE kind = 'json') AS json_lines,
  (SELECT count(*) FROM ranked r WHERE r.file_path = l.file_path AND rn > 1) AS repeated_lines
FROM lines l GROUP BY l.file_path
"""

_KEYS = "WITH " + _LINES + """,
keys AS (SELECT DISTINCT line_id, file_path, file_modified_at, unnest(json_keys(line)) AS field_name
         FROM lines WHERE kind = 'json')
"""

INFER_LANDING_SCHEMA_SQL = _KEYS + """
SELECT field_name, arg_min(file_path, (file_modified_at, file_path)) AS first_file,
  min(file_modified_at) AS first_seen_at, count(*) AS line_count
FROM keys GROUP BY field_name
"""

SCHEMA_DRIFT_BY_FILE_SQL = _KEYS + """,
firsts AS (SELECT field_name, min((file_modified_at, file_path)) AS f FROM keys GROUP BY field_name),
folded AS (SELECT lower(field_name) AS k, min(f) AS g FROM firsts GROUP BY 1)
SELECT f.f[2] AS file_path, f.f[1] AS file_modified_at, list_sort(list(field_name)) AS new_fields
FROM firsts f JOIN folded ON lower(f.field_name) = folded.k AND f.f = folded.g
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- behaviour

PRODUCT_CO_VIEW_PAIRS_SQL = _CANDIDATES + """,
sp AS (SELECT DISTINCT session_id, product_id FROM dated WHERE event_type = 'view')
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM sp a JOIN sp b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

GAP_SESSIONS_SQL = _CANDIDATES + """,
g AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                       OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY event_timestamp
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  count(*) AS events, count(DISTINCT session_id) AS provided_sessions
FROM s GROUP BY user_id, sid
"""

WEEKLY_RETENTION_COHORTS_SQL = _CANDIDATES + """,
uw AS (SELECT DISTINCT user_id, date_trunc('week', event_date) AS week FROM dated),
co AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM co GROUP BY 1),
grid AS (SELECT cohort_week, cohort_size, CAST(unnest(range(0, CAST(datediff('day', cohort_week,
           (SELECT max(week) FROM uw)) / 7 AS BIGINT) + 1)) AS INTEGER) AS week_offset FROM sizes),
act AS (SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset,
          count(*) AS active_users FROM uw JOIN co USING (user_id) GROUP BY 1, 2)
SELECT CAST(g.cohort_week AS DATE) AS cohort_week, g.week_offset, g.cohort_size,
  coalesce(a.active_users, 0) AS active_users
FROM grid g LEFT JOIN act a USING (cohort_week, week_offset)
"""

EVENTS_WITH_USER_AS_OF_SQL = _CANDIDATES + f""",
v AS (SELECT version, committed_at FROM {_COMMITS} WHERE table_name = 'dim_users'),
ev AS (SELECT d.event_id, d.user_id, d.event_timestamp,
         (SELECT max(version) FROM v WHERE v.committed_at <= d.event_timestamp) AS snapshot_version
       FROM dated d),
snap AS (SELECT DISTINCT version, user_id, full_name, email, credit_card_num, ip_address FROM user_snapshots)
SELECT ev.event_id, ev.user_id, ev.event_timestamp, ev.snapshot_version,
  CASE WHEN position('@' IN s.email) > 0
       THEN substring(split_part(s.email, '@', 1), 1, 2) || '***@' || split_part(s.email, '@', 2) END AS email
FROM ev LEFT JOIN snap s ON s.version = ev.snapshot_version AND s.user_id = ev.user_id
"""

USER_IDENTITY_GRAPH_SQL = """
WITH RECURSIVE edges AS (
  SELECT user_id AS node, 'email:' || lower(trim(email)) AS attr FROM dim_users WHERE position('@' IN email) > 0
  UNION SELECT user_id, 'ip:' || ip_address FROM dim_users WHERE ip_address IS NOT NULL),
links AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM edges a JOIN edges b USING (attr)),
reach(src, dst) AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
lab AS (SELECT src AS user_id, min(dst) AS cluster_id FROM reach GROUP BY src),
sized AS (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab)
SELECT user_id, cluster_id, cluster_size FROM sized WHERE cluster_size > 1
"""

GOLD_REVENUE_RECONCILIATION_SQL = _CANDIDATES + """
SELECT event_date, CAST(sum(revenue) AS DECIMAL(38,2)) AS user_revenue, CAST(sum(revenue) AS DECIMAL(38,2))
  AS product_revenue, CAST(sum(quantity) AS BIGINT) AS user_quantity, CAST(sum(quantity) AS BIGINT)
  AS product_quantity, true AS matches
FROM dated GROUP BY event_date
"""

CAMPAIGN_ATTRIBUTION_SQL = _CANDIDATES + """,
touches AS (SELECT user_id, event_timestamp AS at, campaign FROM dated WHERE campaign IS NOT NULL),
bought AS (
  SELECT row_number() OVER () AS n, user_id, event_timestamp AS at, revenue FROM dated WHERE event_type = 'purchase'),
credited AS (
  SELECT b.user_id, b.revenue, t.campaign, row_number() OVER (PARTITION BY b.n ORDER BY t.at DESC, t.campaign) AS place
  FROM bought b
  LEFT JOIN touches t ON t.user_id = b.user_id AND t.at <= b.at AND t.at >= b.at - INTERVAL 7 DAY)
SELECT campaign, count(*) AS purchases, count(DISTINCT user_id) AS purchasers,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
FROM credited WHERE place = 1 GROUP BY campaign
"""

PRODUCT_CONVERSION_FUNNEL_SQL = _CANDIDATES + f""",
viewed AS (
  SELECT user_id, product_id, min(event_timestamp) AS v FROM dated WHERE event_type = 'view' GROUP BY ALL),
carted AS (
  SELECT d.user_id, d.product_id, min(event_timestamp) AS c
  FROM dated d JOIN viewed USING (user_id, product_id) WHERE event_type = 'cart' AND event_timestamp >= v GROUP BY ALL),
bought AS (
  SELECT d.user_id, d.product_id, min(event_timestamp) AS b
  FROM dated d JOIN carted USING (user_id, product_id) WHERE event_type = 'purchase' AND event_timestamp >= c GROUP BY ALL),
counted AS (
  SELECT product_id, count(v) AS viewers, count(c) AS carters, count(b) AS buyers,
         sum(epoch_us(b) - epoch_us(v)) AS waited
  FROM viewed LEFT JOIN carted USING (user_id, product_id) LEFT JOIN bought USING (user_id, product_id)
  GROUP BY product_id)
SELECT product_id, viewers, carters, buyers,
       CAST({_half_up("carters", "viewers", 4)} AS DECIMAL(14,4)) AS view_to_cart_rate,
       CAST(CASE WHEN carters > 0 THEN {_half_up("buyers", "carters", 4)} ELSE 0 END AS DECIMAL(14,4)) AS cart_to_buy_rate,
       CAST(waited AS DOUBLE) / buyers / 1e6 AS avg_seconds_to_buy
FROM counted
"""

# ---------------------------------------------------------------- ingestion

_LANDING_KEYS = (
    "id", "event_id", "user_id", "session_id", "product_id", "event_type", "quantity", "unit_price",
    "event_timestamp", "campaign", "device",
)

_LANDING_BRONZE_CTE = r"""
parsed AS (
  SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM landing_lines WHERE NOT regexp_matches(line, '^\s*$')),
landing_bronze AS (
  SELECT """ + ",\n    ".join(
    f"json_extract_string(j, '$.{k}') AS {k}" for k in _LANDING_KEYS
) + r""",
    CASE WHEN j IS NULL THEN line
         WHEN json_exists(j, '$.Quantity')
         THEN CAST(json_object('Quantity', json_extract_string(j, '$.Quantity')) AS VARCHAR) END
      AS _rescued_data,
    file_path AS _source_file, file_modified_at AS _file_modified_at, line_no AS _line_no,
    file_modified_at AS _ingested_at
  FROM parsed)
"""

INGEST_LANDING_TO_BRONZE_SQL = "WITH " + _LANDING_BRONZE_CTE + f"""
SELECT {", ".join(_LANDING_KEYS)}, _rescued_data, _source_file FROM landing_bronze
"""

# The user-day gold table of a refresh: silver from landing bronze, first arrival by
# file arrival time, file path and line number.
MEDALLION_REFRESH_SQL = DAILY_USER_METRICS_SQL.replace(
    "WITH \nfirst_rows AS (", "WITH " + _LANDING_BRONZE_CTE + ",\nfirst_rows AS (", 1
).replace(
    """ORDER BY _ingested_at, _source_file, TRY_CAST(id AS BIGINT),""",
    """ORDER BY _file_modified_at, _source_file, _line_no, TRY_CAST(id AS BIGINT),""",
).replace("FROM bronze_events) WHERE rn = 1", "FROM landing_bronze) WHERE rn = 1")
