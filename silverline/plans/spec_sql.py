"""Specification SQL (DuckDB dialect) for the deterministic reports of this package.

Each constant states, in plain SQL over the raw input tables registered as
views under their own names, what one report returns under the shipped rule
set. The tests run them in DuckDB and compare with the Spark results. They are
specifications, not code paths: nothing in the library executes them.

Dialect notes: ``trim(x, ' ')`` strips spaces only (plain ``trim`` also strips
other white space in DuckDB); ascending sorts state where NULLs go.
"""

# Shared definitions: bronze typing, standardizing, silver, quarantine, gold.
_BASE = r"""
WITH
customers_bronze AS (
  SELECT CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
         customer_name, city, customer_email, source_file AS _source_file, line_no AS _line_no
  FROM customer_rows),
orders_bronze AS (
  SELECT CASE WHEN regexp_full_match(order_id, '[+-]?[0-9]+') THEN TRY_CAST(order_id AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
         CASE WHEN regexp_full_match(replace(amount, ',', ''), '[+-]?[0-9]{1,8}([.][0-9]+)?')
              THEN TRY_CAST(replace(amount, ',', '') AS DECIMAL(10,2)) END AS amount,
         city, source_file AS _source_file, line_no AS _line_no
  FROM order_rows),
customers_std AS (
  SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(city, ' ') AS city, customer_email,
         _source_file, customer_name AS raw_name, city AS raw_city
  FROM customers_bronze),
customers_silver AS (
  SELECT customer_id, customer_name, city, customer_email, _source_file,
         CASE WHEN city IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END AS region
  FROM customers_std WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL),
customers_rejected AS (
  SELECT customer_id, raw_name AS customer_name, raw_city AS city, customer_email, _source_file,
         concat_ws(', ', CASE WHEN customer_id IS NULL THEN 'VALID_CUSTOMER_ID' END,
                         CASE WHEN customer_name IS NULL THEN 'VALID_CUSTOMER_NAME' END) AS rejection_reason,
         CASE WHEN customer_id IS NULL THEN 'critical' ELSE 'business_invalid' END AS rejection_severity,
         '1.0' AS rule_version
  FROM customers_std WHERE customer_id IS NULL OR customer_name IS NULL),
orders_silver AS (
  SELECT order_id, customer_id, amount, city, _source_file, _line_no,
         CASE WHEN city IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END AS region
  FROM orders_bronze WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL),
orders_rejected AS (
  SELECT order_id, customer_id, amount, city, _source_file,
         concat_ws(', ', CASE WHEN order_id IS NULL THEN 'VALID_ORDER_ID' END,
                         CASE WHEN customer_id IS NULL THEN 'VALID_CUSTOMER_ID' END,
                         CASE WHEN amount IS NULL THEN 'VALID_AMOUNT' END) AS rejection_reason,
         CASE WHEN order_id IS NULL OR customer_id IS NULL THEN 'critical' ELSE 'business_invalid' END AS rejection_severity,
         '1.0' AS rule_version
  FROM orders_bronze WHERE order_id IS NULL OR customer_id IS NULL OR amount IS NULL),
order_rollup AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
  FROM orders_silver GROUP BY customer_id),
gold AS (
  SELECT c.customer_id, c.customer_name, c.city, c.region,
         CAST(coalesce(r.order_count, 0) AS BIGINT) AS order_count,
         CAST(coalesce(r.total_amount, 0) AS DECIMAL(20,2)) AS total_amount
  FROM customers_silver c LEFT JOIN order_rollup r USING (customer_id)),
feed_bronze AS (
  SELECT source_file, line_no, delivered_at,
         CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS customer_id,
         customer_name, city, customer_email, change_type,
         CASE WHEN regexp_full_match(sequence_num, '[+-]?[0-9]+') THEN TRY_CAST(sequence_num AS BIGINT) END AS sequence_num
  FROM customer_feed),
feed_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sequence_num DESC,
            (coalesce(change_type = 'DELETE', false)) DESC,
            customer_name DESC NULLS LAST, city DESC NULLS LAST, customer_email DESC NULLS LAST) AS rn
  FROM feed_bronze WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL),
feed_state AS (
  SELECT customer_id, customer_name, city, customer_email, sequence_num,
         coalesce(change_type = 'DELETE', false) AS is_deleted
  FROM feed_ranked WHERE rn = 1),
cdc_current AS (
  SELECT customer_id, customer_name, city, customer_email FROM feed_state WHERE NOT is_deleted)
"""

STANDARDIZE_CUSTOMERS_SQL = _BASE + """
SELECT customer_id, customer_name, city, customer_email, _source_file FROM customers_std
"""

DERIVE_REGION_SQL = _BASE + """
SELECT 'customers' AS entity, city, CASE WHEN city IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END AS region,
       CAST(count(*) AS BIGINT) AS row_count FROM customers_std GROUP BY city
UNION ALL
SELECT 'orders', city, CASE WHEN city IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END,
       CAST(count(*) AS BIGINT) FROM orders_bronze GROUP BY city
"""

ORDER_ROLLUP_SQL = _BASE + "SELECT * FROM order_rollup"

CUSTOMER_ORDER_SUMMARY_SQL = _BASE + "SELECT * FROM gold"

ORPHAN_ORDERS_SQL = _BASE + """
SELECT order_id, customer_id, amount, city FROM orders_silver o
WHERE NOT EXISTS (SELECT 1 FROM customers_silver c WHERE c.customer_id = o.customer_id)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = _BASE + """
SELECT customer_id, customer_name, city, region FROM customers_silver c
WHERE NOT EXISTS (SELECT 1 FROM orders_silver o WHERE o.customer_id = c.customer_id)
"""

REGION_SUMMARY_SQL = _BASE + """
SELECT region, CAST(count(*) AS BIGINT) AS customer_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers,
       CAST(sum(order_count) AS BIGINT) AS order_count, CAST(sum(total_amount) AS DECIMAL(30,2)) AS total_amount
FROM gold GROUP BY region
"""

TOP_CUSTOMERS_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id ASC, customer_name ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, customer_name, region, order_count, total_amount
FROM gold ORDER BY rank LIMIT 100
"""

NEGATIVE_TOTALS_SQL = _BASE + """
SELECT customer_id, customer_name, region, order_count, total_amount FROM gold WHERE total_amount < 0
"""

REJECTED_ROWS_SQL = _BASE + """
SELECT * FROM (
  SELECT 'customers' AS entity, customer_id AS row_id, rejection_reason FROM customers_rejected
  UNION ALL
  SELECT 'orders', order_id, rejection_reason FROM orders_rejected)
ORDER BY entity, row_id NULLS FIRST
"""

REJECTION_SUMMARY_SQL = _BASE + """
SELECT * FROM (
  SELECT 'customers' AS entity, rejection_reason, CAST(count(*) AS BIGINT) AS row_count FROM customers_rejected GROUP BY 2
  UNION ALL
  SELECT 'orders', rejection_reason, CAST(count(*) AS BIGINT) FROM orders_rejected GROUP BY 2)
ORDER BY entity, row_count DESC
"""

EXPECTATION_METRICS_SQL = _BASE + """
SELECT 'customers_silver' AS dataset, 'valid_customer_id' AS rule_name, 'critical' AS severity,
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL) AS BIGINT) AS passed_records,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failed_records FROM customers_std
UNION ALL
SELECT 'customers_silver', 'valid_customer_name', 'business_invalid',
       CAST(count(*) FILTER (WHERE customer_name IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE customer_name IS NULL) AS BIGINT) FROM customers_std
UNION ALL
SELECT 'customers_silver', 'valid_customer_email', 'warning',
       CAST(count(*) FILTER (WHERE customer_email IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) FROM customers_std
UNION ALL
SELECT 'orders_silver', 'valid_order_id', 'critical',
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM orders_bronze
UNION ALL
SELECT 'orders_silver', 'valid_customer_id', 'critical',
       CAST(count(*) FILTER (WHERE customer_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM orders_bronze
UNION ALL
SELECT 'orders_silver', 'valid_amount', 'business_invalid',
       CAST(count(*) FILTER (WHERE amount IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM orders_bronze
"""

EXPECT_WARN_SQL = _BASE + """
SELECT 'customers' AS rule_set, 'valid_customer_email' AS rule_name,
       CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS violations FROM customers_std
"""

QUALITY_RECONCILIATION_SQL = _BASE + """
SELECT 'customers' AS entity, b.n AS bronze_rows, s.n AS silver_rows, r.n AS rejected_rows, b.n - s.n AS dropped_rows,
       s.w AS warned_rows, (s.n + r.n = b.n AND b.n - s.n = r.n) AS balanced
FROM (SELECT CAST(count(*) AS BIGINT) n FROM customers_bronze) b,
     (SELECT CAST(count(*) AS BIGINT) n, CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) w FROM customers_silver) s,
     (SELECT CAST(count(*) AS BIGINT) n FROM customers_rejected) r
UNION ALL
SELECT 'orders', b.n, s.n, r.n, b.n - s.n, CAST(0 AS BIGINT), (s.n + r.n = b.n AND b.n - s.n = r.n)
FROM (SELECT CAST(count(*) AS BIGINT) n FROM orders_bronze) b,
     (SELECT CAST(count(*) AS BIGINT) n FROM orders_silver) s,
     (SELECT CAST(count(*) AS BIGINT) n FROM orders_rejected) r
"""

SEVERITY_ROUTING_SQL = """
SELECT rule_set, rule_name, m.mode,
       CASE WHEN severity = 'critical' THEN (CASE WHEN m.mode = 'fail' THEN 'fail' ELSE 'drop' END)
            WHEN severity = 'business_invalid' THEN 'drop' ELSE 'warn' END AS action,
       severity IN ('critical', 'business_invalid') AS quarantined
FROM quality_rules, (VALUES ('drop'), ('fail')) AS m(mode)
"""

DUPLICATE_KEYS_SQL = _BASE + """
SELECT 'customers' AS entity, customer_id AS id, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT (customer_name, city, customer_email)) AS BIGINT) AS versions
FROM customers_bronze WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'orders', order_id, CAST(count(*) AS BIGINT), CAST(count(DISTINCT (customer_id, amount, city)) AS BIGINT)
FROM orders_bronze WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

ORDERS_DEDUP_SQL = _BASE + """
SELECT order_id, customer_id, amount, city, region, _source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _source_file DESC, _line_no DESC) AS rn FROM orders_silver)
WHERE rn = 1
"""

CDC_CURRENT_STATE_SQL = _BASE + "SELECT * FROM cdc_current"

CDC_STATE_WITH_TOMBSTONES_SQL = _BASE + "SELECT * FROM feed_state"

CDC_FEED_REJECTS_SQL = """
SELECT source_file, line_no, customer_id, sequence_num,
       concat_ws(', ', CASE WHEN k IS NULL THEN 'NULL_KEY' END, CASE WHEN q IS NULL THEN 'NULL_SEQUENCE' END) AS reject_reason
FROM (SELECT *, CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS k,
             CASE WHEN regexp_full_match(sequence_num, '[+-]?[0-9]+') THEN TRY_CAST(sequence_num AS BIGINT) END AS q
      FROM customer_feed)
WHERE k IS NULL OR q IS NULL
"""

LATE_CHANGES_SQL = _BASE + """
SELECT * FROM (
  SELECT f.source_file, f.line_no, f.customer_id, f.sequence_num,
         (SELECT max(e.sequence_num) FROM feed_bronze e
          WHERE e.customer_id = f.customer_id AND e.sequence_num IS NOT NULL AND e.delivered_at < f.delivered_at)
           AS max_earlier_sequence
  FROM feed_bronze f WHERE f.customer_id IS NOT NULL AND f.sequence_num IS NOT NULL)
WHERE sequence_num < max_earlier_sequence
"""

CUSTOMERS_AS_OF_SQL = _BASE.replace(
    "FROM feed_bronze WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL",
    "FROM feed_bronze WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL "
    "AND sequence_num <= 173568960000000",
) + "SELECT * FROM cdc_current"

SCD2_CUSTOMER_HISTORY_SQL = _BASE + """
, per_seq AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, sequence_num ORDER BY
              (coalesce(change_type = 'DELETE', false)) DESC,
              customer_name DESC NULLS LAST, city DESC NULLS LAST, customer_email DESC NULLS LAST) AS rn
    FROM feed_bronze WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL) WHERE rn = 1),
ordered AS (
  SELECT *, lead(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS valid_to FROM per_seq)
SELECT customer_id, customer_name, city, customer_email, sequence_num AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM ordered WHERE NOT coalesce(change_type = 'DELETE', false)
"""

CURRENT_VS_SILVER_SQL = _BASE + """
, cur AS (SELECT customer_id, trim(customer_name, ' ') AS n, trim(city, ' ') AS c, customer_email AS e FROM cdc_current),
ids AS (SELECT customer_id FROM cur UNION SELECT customer_id FROM customers_silver)
SELECT * FROM (
  SELECT i.customer_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM customers_silver s WHERE s.customer_id = i.customer_id) THEN 'only_current'
         WHEN NOT EXISTS (SELECT 1 FROM cur WHERE cur.customer_id = i.customer_id) THEN 'only_silver'
         WHEN EXISTS (SELECT 1 FROM cur JOIN customers_silver s ON s.customer_id = cur.customer_id
                      WHERE cur.customer_id = i.customer_id AND s.customer_name IS NOT DISTINCT FROM cur.n
                        AND s.city IS NOT DISTINCT FROM cur.c AND s.customer_email IS NOT DISTINCT FROM cur.e) THEN 'same'
         ELSE 'differs' END AS status
  FROM ids i) WHERE status <> 'same'
"""

CDC_DELIVERY_STATS_SQL = _BASE + """
, late AS (""" + LATE_CHANGES_SQL.replace(_BASE, "").strip() + """)
SELECT f.source_file, min(f.delivered_at) AS delivered_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE change_type = 'INSERT') AS BIGINT) AS inserts,
       CAST(count(*) FILTER (WHERE change_type = 'UPDATE') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE change_type = 'DELETE') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE change_type IS NULL OR change_type NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS BIGINT) AS other_types,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR sequence_num IS NULL) AS BIGINT) AS rejected,
       CAST(coalesce(max(l.n), 0) AS BIGINT) AS late
FROM feed_bronze f LEFT JOIN (SELECT source_file, count(*) AS n FROM late GROUP BY 1) l USING (source_file)
GROUP BY f.source_file
"""

SPEC_SQL = {
    "standardize_customers": STANDARDIZE_CUSTOMERS_SQL,
    "derive_region": DERIVE_REGION_SQL,
    "order_rollup": ORDER_ROLLUP_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "negative_totals": NEGATIVE_TOTALS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "rejection_summary": REJECTION_SUMMARY_SQL,
    "expectation_metrics": EXPECTATION_METRICS_SQL,
    "expect_warn": EXPECT_WARN_SQL,
    "quality_reconciliation": QUALITY_RECONCILIATION_SQL,
    "severity_routing": SEVERITY_ROUTING_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "orders_dedup": ORDERS_DEDUP_SQL,
    "cdc_current_state": CDC_CURRENT_STATE_SQL,
    "cdc_state_with_tombstones": CDC_STATE_WITH_TOMBSTONES_SQL,
    "cdc_feed_rejects": CDC_FEED_REJECTS_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "cdc_delivery_stats": CDC_DELIVERY_STATS_SQL,
    "customers_as_of": CUSTOMERS_AS_OF_SQL,
    "scd2_customer_history": SCD2_CUSTOMER_HISTORY_SQL,
    "current_vs_silver": CURRENT_VS_SILVER_SQL,
}

# Run-log definitions: parsed events, run history, flow progress.
_EVENTS = r"""
WITH
ev AS (
  SELECT timestamp AS ts, event_type, level, message, origin.pipeline_name AS pipeline_name,
         origin.update_id AS update_id, origin.flow_name AS flow_name,
         CASE WHEN json_valid(details) THEN details END AS j
  FROM run_events),
evp AS (
  SELECT *, json_extract_string(j, '$.update_progress.state') AS state,
         json_extract_string(j, '$.flow_progress.status') AS status,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.flow_progress.metrics.num_output_rows'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.flow_progress.metrics.num_output_rows') AS BIGINT) END AS nrows,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.flow_progress.data_quality.dropped_records'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.flow_progress.data_quality.dropped_records') AS BIGINT) END AS ndropped
  FROM ev),
up AS (
  SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY ts DESC, state DESC NULLS LAST) AS rn
  FROM evp WHERE event_type = 'update_progress'),
runs AS (
  SELECT update_id, min(ts) AS started_at, max(ts) AS ended_at,
         CAST(date_sub('second', min(ts), max(ts)) AS BIGINT) AS duration_seconds,
         max(CASE WHEN rn = 1 THEN state END) AS final_state
  FROM up GROUP BY update_id),
pipes AS (SELECT update_id, max(pipeline_name) AS pipeline_name FROM evp GROUP BY update_id),
fp AS (
  SELECT update_id, flow_name AS table_name, max(nrows) AS output_rows, max(ndropped) AS dropped_records
  FROM evp WHERE event_type = 'flow_progress' AND nrows IS NOT NULL AND flow_name IS NOT NULL
    AND NOT starts_with(flow_name, 'pipelines.')
  GROUP BY update_id, flow_name),
done AS (
  SELECT r.*, p.pipeline_name FROM runs r LEFT JOIN pipes p ON r.update_id IS NOT DISTINCT FROM p.update_id
  WHERE r.final_state = 'COMPLETED'),
thr AS (
  SELECT d.update_id, CAST(coalesce(t.total, 0) AS BIGINT) AS total_output_rows, d.duration_seconds,
         CASE WHEN d.duration_seconds <> 0 THEN CAST(coalesce(t.total, 0) AS DOUBLE) / d.duration_seconds END AS rows_per_second,
         d.pipeline_name
  FROM done d LEFT JOIN (SELECT update_id, sum(output_rows) AS total FROM fp GROUP BY 1) t
    ON d.update_id IS NOT DISTINCT FROM t.update_id),
trend AS (
  SELECT p.pipeline_name, CAST(timezone('UTC', r.started_at) AS DATE) AS day, f.table_name,
         CAST(count(*) AS BIGINT) AS runs, CAST(sum(f.output_rows) AS BIGINT) AS output_rows,
         CAST(coalesce(sum(f.dropped_records), 0) AS BIGINT) AS dropped_records
  FROM fp f JOIN runs r ON f.update_id IS NOT DISTINCT FROM r.update_id
  LEFT JOIN pipes p ON f.update_id IS NOT DISTINCT FROM p.update_id
  GROUP BY 1, 2, 3),
trend_rated AS (
  SELECT *, CASE WHEN output_rows + dropped_records <> 0
                 THEN CAST(dropped_records AS DOUBLE) / (output_rows + dropped_records) END AS drop_rate
  FROM trend)
"""

RUN_HISTORY_SQL = _EVENTS + "SELECT * FROM runs ORDER BY started_at DESC"

FLOW_PROGRESS_SQL = _EVENTS + "SELECT * FROM fp ORDER BY update_id NULLS FIRST, table_name NULLS FIRST"

RUN_FAILURES_SQL = _EVENTS + """
, err AS (
  SELECT update_id, split_part(message, chr(10), 1) AS first_error FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY ts, message) AS rn FROM evp WHERE level = 'ERROR')
  WHERE rn = 1),
ff AS (
  SELECT update_id, count(DISTINCT flow_name) AS n FROM evp
  WHERE event_type = 'flow_progress' AND status = 'FAILED' GROUP BY update_id)
SELECT r.update_id, p.pipeline_name, r.ended_at AS failed_at, CAST(coalesce(ff.n, 0) AS BIGINT) AS failed_flows,
       e.first_error
FROM runs r
LEFT JOIN pipes p ON r.update_id IS NOT DISTINCT FROM p.update_id
LEFT JOIN ff ON r.update_id IS NOT DISTINCT FROM ff.update_id
LEFT JOIN err e ON r.update_id IS NOT DISTINCT FROM e.update_id
WHERE r.final_state = 'FAILED'
"""

EXPECTATION_HISTORY_SQL = _EVENTS + """
, ex AS (
  SELECT update_id, unnest(json_extract(j, '$.flow_progress.data_quality.expectations[*]')) AS e
  FROM evp WHERE event_type = 'flow_progress' AND json_type(j, '$.flow_progress.data_quality.expectations') = 'ARRAY')
SELECT update_id, json_extract_string(e, '$.dataset') AS dataset, json_extract_string(e, '$.name') AS expectation,
       max(CASE WHEN regexp_full_match(json_extract_string(e, '$.passed_records'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(e, '$.passed_records') AS BIGINT) END) AS passed_records,
       max(CASE WHEN regexp_full_match(json_extract_string(e, '$.failed_records'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(e, '$.failed_records') AS BIGINT) END) AS failed_records
FROM ex GROUP BY 1, 2, 3
"""

FLOW_DURATIONS_SQL = _EVENTS + """
, fl AS (
  SELECT *, row_number() OVER (PARTITION BY update_id, flow_name ORDER BY ts DESC, status DESC NULLS LAST) AS rn
  FROM evp WHERE event_type = 'flow_progress' AND update_id IS NOT NULL AND flow_name IS NOT NULL
    AND NOT starts_with(flow_name, 'pipelines.'))
SELECT update_id, flow_name, min(ts) AS first_at, max(ts) AS last_at,
       CAST(date_sub('second', min(ts), max(ts)) AS BIGINT) AS duration_seconds,
       max(CASE WHEN rn = 1 THEN status END) AS final_status
FROM fl GROUP BY 1, 2
"""

RUN_THROUGHPUT_SQL = _EVENTS + "SELECT update_id, total_output_rows, duration_seconds, rows_per_second FROM thr"

ROW_COUNT_DRIFT_SQL = _EVENTS + """
, x AS (
  SELECT d.pipeline_name, f.update_id, f.table_name, f.output_rows,
         lag(f.output_rows) OVER (PARTITION BY d.pipeline_name, f.table_name
                                  ORDER BY d.started_at NULLS FIRST, f.update_id NULLS FIRST) AS previous_output_rows
  FROM fp f JOIN done d ON f.update_id IS NOT DISTINCT FROM d.update_id)
SELECT *, CASE WHEN previous_output_rows <> 0
               THEN CAST(output_rows - previous_output_rows AS DOUBLE) / previous_output_rows END AS change_ratio
FROM x
"""

QUALITY_TREND_SQL = _EVENTS + "SELECT * FROM trend_rated"

DROP_RATE_ANOMALIES_SQL = _EVENTS + """
, s AS (
  SELECT pipeline_name, table_name, day, drop_rate,
         count(*) OVER w AS n, avg(drop_rate) OVER w AS mean_rate, stddev_pop(drop_rate) OVER w AS std_rate
  FROM trend_rated WHERE drop_rate IS NOT NULL
  WINDOW w AS (PARTITION BY pipeline_name, table_name))
SELECT pipeline_name, table_name, day, drop_rate, mean_rate, std_rate FROM s
WHERE n >= 7 AND std_rate > 0 AND drop_rate > mean_rate + 3 * std_rate
"""

RUN_DURATION_MODEL_SQL = _EVENTS + """
, agg AS (
  SELECT pipeline_name, CAST(count(*) AS BIGINT) AS runs,
         avg(CAST(total_output_rows AS DOUBLE)) AS mx, avg(CAST(duration_seconds AS DOUBLE)) AS my,
         var_pop(CAST(total_output_rows AS DOUBLE)) AS vx, var_pop(CAST(duration_seconds AS DOUBLE)) AS vy,
         covar_pop(CAST(total_output_rows AS DOUBLE), CAST(duration_seconds AS DOUBLE)) AS cxy
  FROM thr GROUP BY pipeline_name)
SELECT pipeline_name, runs,
       CASE WHEN runs >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN runs >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN runs >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM agg
"""

SPEC_SQL.update({
    "run_history": RUN_HISTORY_SQL,
    "flow_progress": FLOW_PROGRESS_SQL,
    "run_failures": RUN_FAILURES_SQL,
    "expectation_history": EXPECTATION_HISTORY_SQL,
    "flow_durations": FLOW_DURATIONS_SQL,
    "run_throughput": RUN_THROUGHPUT_SQL,
    "row_count_drift": ROW_COUNT_DRIFT_SQL,
    "quality_trend": QUALITY_TREND_SQL,
    "drop_rate_anomalies": DROP_RATE_ANOMALIES_SQL,
    "run_duration_model": RUN_DURATION_MODEL_SQL,
})

AMOUNT_OUTLIERS_SQL = _BASE + """
, os AS (SELECT order_id, customer_id, amount FROM orders_silver),
m AS (SELECT customer_id, median(CAST(amount AS DECIMAL(20,6))) AS m FROM os GROUP BY customer_id HAVING count(*) >= 10),
d AS (SELECT os.*, m.m, abs(os.amount - m.m) AS dev FROM os JOIN m USING (customer_id)),
mad AS (SELECT customer_id, median(CAST(dev AS DECIMAL(20,6))) AS mad FROM d GROUP BY customer_id)
SELECT order_id, customer_id, amount, CAST(m AS DOUBLE) AS median_amount, CAST(mad AS DOUBLE) AS mad
FROM d JOIN mad USING (customer_id) WHERE mad > 0 AND dev > 5 * mad
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'customer_rows' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customer_rows
UNION ALL SELECT 'order_rows', CAST(count(*) AS BIGINT) FROM order_rows
UNION ALL SELECT 'customer_feed', CAST(count(*) AS BIGINT) FROM customer_feed
UNION ALL SELECT 'landing_files', CAST(count(*) AS BIGINT) FROM landing_files
UNION ALL SELECT 'run_events', CAST(count(*) AS BIGINT) FROM run_events
UNION ALL SELECT 'quality_rules', CAST(count(*) AS BIGINT) FROM quality_rules
UNION ALL SELECT 'data_contracts', CAST(count(*) AS BIGINT) FROM data_contracts
"""

SPEC_SQL.update({
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
})

# Jobs over the same definitions: counts of what the medallion run publishes.
_COUNTS = _BASE + r"""
, counts AS (
  SELECT 'customers_bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM customers_bronze
  UNION ALL SELECT 'customers_silver', count(*) FROM customers_silver
  UNION ALL SELECT 'customers_rejected', count(*) FROM customers_rejected
  UNION ALL SELECT 'orders_bronze', count(*) FROM orders_bronze
  UNION ALL SELECT 'orders_silver', count(*) FROM orders_silver
  UNION ALL SELECT 'orders_rejected', count(*) FROM orders_rejected
  UNION ALL SELECT 'customer_order_summary', count(*) FROM gold
  UNION ALL SELECT 'customers_cdc_bronze', count(*) FROM feed_bronze
  UNION ALL SELECT 'customers_current', count(*) FROM cdc_current)
"""

MEDALLION_RUN_SQL = _COUNTS + "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts"

RUN_LOG_SQL = _COUNTS + """
SELECT 'update-0001' AS update_id, table_name, CAST(row_count AS BIGINT) AS output_rows,
       CAST(CASE table_name
              WHEN 'customers_silver' THEN (SELECT count(*) FROM customers_bronze) - row_count
              WHEN 'orders_silver' THEN (SELECT count(*) FROM orders_bronze) - row_count END AS BIGINT) AS dropped_records
FROM counts ORDER BY table_name
"""

HEALTH_CHECKS_SQL = _COUNTS + """
SELECT 'readable' AS "check", table_name AS subject, CAST(row_count AS BIGINT) AS actual,
       'table can be read' AS expected, true AS passed FROM counts
UNION ALL
SELECT 'has_rows', table_name, CAST(row_count AS BIGINT), '> 0', row_count > 0 FROM counts
WHERE table_name IN ('customers_bronze', 'orders_bronze', 'customers_current')
UNION ALL
SELECT 'gold_has_rows', 'customer_order_summary', CAST(g.row_count AS BIGINT),
       '> 0 unless both silver tables are empty',
       g.row_count > 0 OR ((SELECT count(*) FROM customers_silver) = 0 AND (SELECT count(*) FROM orders_silver) = 0)
FROM counts g WHERE g.table_name = 'customer_order_summary'
UNION ALL
SELECT 'no_critical_rejects', 'customers_rejected',
       CAST(count(*) FILTER (WHERE rejection_severity = 'critical') AS BIGINT), '= 0',
       count(*) FILTER (WHERE rejection_severity = 'critical') = 0 FROM customers_rejected
UNION ALL
SELECT 'no_critical_rejects', 'orders_rejected',
       CAST(count(*) FILTER (WHERE rejection_severity = 'critical') AS BIGINT), '= 0',
       count(*) FILTER (WHERE rejection_severity = 'critical') = 0 FROM orders_rejected
"""

MEDALLION_FAIL_MODE_SQL = _BASE + """
SELECT * FROM (
  SELECT 'customers' AS entity, 'valid_customer_id' AS rule_name,
         CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM customers_std
  UNION ALL
  SELECT 'orders', 'valid_order_id', CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) FROM orders_bronze
  UNION ALL
  SELECT 'orders', 'valid_customer_id', CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) FROM orders_bronze)
WHERE violations > 0
"""

EXPECT_FAIL_SQL = """
SELECT rule_name, violations FROM (""" + MEDALLION_FAIL_MODE_SQL + """) WHERE entity = 'orders'
"""

CUSTOMERS_CDC_BRONZE_SQL = _BASE + """
SELECT customer_id, customer_name, city, customer_email, change_type, sequence_num FROM feed_bronze
"""

SPEC_SQL.update({
    "medallion_run": MEDALLION_RUN_SQL,
    "run_log": RUN_LOG_SQL,
    "health_checks": HEALTH_CHECKS_SQL,
    "medallion_fail_mode": MEDALLION_FAIL_MODE_SQL,
    "expect_fail": EXPECT_FAIL_SQL,
    "customers_cdc_bronze": CUSTOMERS_CDC_BRONZE_SQL,
})

# Tables whose rows carry the run time (_ingested_at): the same rows without that column.
CUSTOMERS_BRONZE_SQL = _BASE + "SELECT customer_id, customer_name, city, customer_email, _source_file FROM customers_bronze"
ORDERS_BRONZE_SQL = _BASE + "SELECT order_id, customer_id, amount, city, _source_file FROM orders_bronze"
CUSTOMERS_SILVER_SQL = _BASE + "SELECT customer_id, customer_name, city, customer_email, _source_file, region FROM customers_silver"
ORDERS_SILVER_SQL = _BASE + "SELECT order_id, customer_id, amount, city, _source_file, region FROM orders_silver"
CUSTOMERS_REJECTED_SQL = _BASE + """
SELECT customer_id, customer_name, city, customer_email, _source_file, rejection_reason, rejection_severity, rule_version
FROM customers_rejected"""
ORDERS_REJECTED_SQL = _BASE + """
SELECT order_id, customer_id, amount, city, _source_file, rejection_reason, rejection_severity, rule_version
FROM orders_rejected"""

SPEC_SQL_WITHOUT_RUN_TIME = {
    "customers_bronze": CUSTOMERS_BRONZE_SQL,
    "orders_bronze": ORDERS_BRONZE_SQL,
    "customers_silver": CUSTOMERS_SILVER_SQL,
    "orders_silver": ORDERS_SILVER_SQL,
    "customers_rejected": CUSTOMERS_REJECTED_SQL,
    "orders_rejected": ORDERS_REJECTED_SQL,
}

QUARANTINE_BY_SOURCE_FILE_SQL = _BASE + """
SELECT 'customers' AS entity, b.source_file, b.n AS bronze_rows, coalesce(s.n, 0) AS silver_rows,
       coalesce(r.n, 0) AS rejected_rows, CAST(coalesce(r.n, 0) AS DOUBLE) / b.n AS rejected_share
FROM (SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS n FROM customers_bronze GROUP BY 1) b
LEFT JOIN (SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS n FROM customers_silver GROUP BY 1) s USING (source_file)
LEFT JOIN (SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS n FROM customers_rejected GROUP BY 1) r USING (source_file)
UNION ALL
SELECT 'orders', b.source_file, b.n, coalesce(s.n, 0), coalesce(r.n, 0), CAST(coalesce(r.n, 0) AS DOUBLE) / b.n
FROM (SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS n FROM orders_bronze GROUP BY 1) b
LEFT JOIN (SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS n FROM orders_silver GROUP BY 1) s USING (source_file)
LEFT JOIN (SELECT _source_file AS source_file, CAST(count(*) AS BIGINT) AS n FROM orders_rejected GROUP BY 1) r USING (source_file)
"""

CHANGE_HOTSPOTS_SQL = _BASE + """
, ok AS (SELECT * FROM feed_bronze WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL),
per_key AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS changes,
         CAST(count(*) FILTER (WHERE coalesce(change_type = 'DELETE', false)) AS BIGINT) AS deletes,
         CAST(count(DISTINCT sequence_num) AS BIGINT) AS distinct_sequences,
         min(sequence_num) AS first_sequence, max(sequence_num) AS last_sequence
  FROM ok GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, changes,
       deletes, distinct_sequences, first_sequence, last_sequence,
       CAST(changes AS DOUBLE) / (SELECT count(*) FROM ok) AS share_of_feed
FROM per_key ORDER BY changes DESC, customer_id ASC LIMIT 100
"""

SPEC_SQL.update({
    "quarantine_by_source_file": QUARANTINE_BY_SOURCE_FILE_SQL,
    "change_hotspots": CHANGE_HOTSPOTS_SQL,
})


def _profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_text in columns:
        lengths = (f"CAST(min(length({name})) AS INTEGER) AS min_length, "
                   f"CAST(max(length({name})) AS INTEGER) AS max_length" if is_text
                   else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length")
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS nulls, "
            f"CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values, {lengths} FROM {table}")
    return "\nUNION ALL\n".join(parts)


_TEXT = True
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("customer_rows", [("source_file", _TEXT), ("line_no", False), ("customer_id", _TEXT),
                                   ("customer_name", _TEXT), ("city", _TEXT), ("customer_email", _TEXT)]),
    _profile_sql("order_rows", [("source_file", _TEXT), ("line_no", False), ("order_id", _TEXT),
                                ("customer_id", _TEXT), ("amount", _TEXT), ("city", _TEXT)]),
    _profile_sql("customer_feed", [("source_file", _TEXT), ("delivered_at", False), ("line_no", False),
                                   ("customer_id", _TEXT), ("customer_name", _TEXT), ("city", _TEXT),
                                   ("customer_email", _TEXT), ("change_type", _TEXT), ("sequence_num", _TEXT)]),
])

EXPECTED_COUNTS_SQL = """
SELECT 'quality_rules' AS table_name, CAST(6 AS BIGINT) AS expected, CAST(count(*) AS BIGINT) AS actual,
       count(*) = 6 AS passed FROM quality_rules
UNION ALL
SELECT 'data_contracts', 4, count(*), count(*) = 4 FROM data_contracts
UNION ALL
SELECT 'no_such_table', 0, CAST(NULL AS BIGINT), false
""" + "".join(f"UNION ALL SELECT '{t}', NULL, count(*), false FROM {t}\n" for t in (
    "customer_rows", "order_rows", "customer_feed", "landing_files", "run_events"))

SPEC_SQL.update({
    "column_profile": COLUMN_PROFILE_SQL,
    "expected_counts": EXPECTED_COUNTS_SQL,
})

# The incremental change apply ends with exactly the batch current state; the run monitor keeps
# the same rows as the run history.
CDC_INCREMENTAL_SQL = CDC_CURRENT_STATE_SQL
RUN_MONITOR_STREAM_SQL = _EVENTS + "SELECT * FROM runs"

# Columns of the tables the contracts describe, as this library publishes them.
CONTRACT_COLUMNS_SQL = """
WITH table_columns(table_name, column_name) AS (VALUES
  ('customer_order_summary', 'customer_id'), ('customer_order_summary', 'customer_name'),
  ('customer_order_summary', 'city'), ('customer_order_summary', 'region'),
  ('customer_order_summary', 'order_count'), ('customer_order_summary', 'total_amount'),
  ('customers_silver', 'customer_id'), ('customers_silver', 'customer_name'), ('customers_silver', 'city'),
  ('customers_silver', 'customer_email'), ('customers_silver', '_source_file'),
  ('customers_silver', '_ingested_at'), ('customers_silver', 'region'),
  ('orders_silver', 'order_id'), ('orders_silver', 'customer_id'), ('orders_silver', 'amount'),
  ('orders_silver', 'city'), ('orders_silver', '_source_file'), ('orders_silver', '_ingested_at'),
  ('orders_silver', 'region'),
  ('customers_current', 'customer_id'), ('customers_current', 'customer_name'), ('customers_current', 'city'),
  ('customers_current', 'customer_email')),
contract_columns AS (
  SELECT table_name, unnest(columns).name AS column_name FROM data_contracts)
SELECT c.table_name, c.column_name,
       EXISTS (SELECT 1 FROM table_columns t WHERE t.table_name = c.table_name AND t.column_name = c.column_name)
         AS present
FROM contract_columns c
"""

SPEC_SQL.update({
    "run_monitor_stream": RUN_MONITOR_STREAM_SQL,
    "contract_columns": CONTRACT_COLUMNS_SQL,
})

CONTRACT_STRICT_SQL = _BASE + """
, table_types(table_name, column_name, actual_type) AS (VALUES
  ('customer_order_summary', 'customer_id', 'bigint'), ('customer_order_summary', 'customer_name', 'string'),
  ('customer_order_summary', 'city', 'string'), ('customer_order_summary', 'region', 'string'),
  ('customer_order_summary', 'order_count', 'bigint'), ('customer_order_summary', 'total_amount', 'decimal(20,2)'),
  ('customers_silver', 'customer_id', 'bigint'), ('customers_silver', 'customer_name', 'string'),
  ('customers_silver', 'city', 'string'), ('customers_silver', 'customer_email', 'string'),
  ('customers_silver', '_source_file', 'string'), ('customers_silver', '_ingested_at', 'timestamp'),
  ('customers_silver', 'region', 'string'),
  ('orders_silver', 'order_id', 'bigint'), ('orders_silver', 'customer_id', 'bigint'),
  ('orders_silver', 'amount', 'decimal(10,2)'), ('orders_silver', 'city', 'string'),
  ('orders_silver', '_source_file', 'string'), ('orders_silver', '_ingested_at', 'timestamp'),
  ('orders_silver', 'region', 'string'),
  ('customers_current', 'customer_id', 'bigint'), ('customers_current', 'customer_name', 'string'),
  ('customers_current', 'city', 'string'), ('customers_current', 'customer_email', 'string')),
null_counts AS (
  SELECT 'customer_order_summary' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS n FROM gold
  UNION ALL SELECT 'customer_order_summary', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM gold
  UNION ALL SELECT 'customer_order_summary', 'city', count(*) FILTER (WHERE city IS NULL) FROM gold
  UNION ALL SELECT 'customer_order_summary', 'region', count(*) FILTER (WHERE region IS NULL) FROM gold
  UNION ALL SELECT 'customer_order_summary', 'order_count', count(*) FILTER (WHERE order_count IS NULL) FROM gold
  UNION ALL SELECT 'customer_order_summary', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM gold
  UNION ALL SELECT 'customers_silver', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customers_silver
  UNION ALL SELECT 'customers_silver', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customers_silver
  UNION ALL SELECT 'customers_silver', 'city', count(*) FILTER (WHERE city IS NULL) FROM customers_silver
  UNION ALL SELECT 'customers_silver', 'customer_email', count(*) FILTER (WHERE customer_email IS NULL) FROM customers_silver
  UNION ALL SELECT 'customers_silver', 'region', count(*) FILTER (WHERE region IS NULL) FROM customers_silver
  UNION ALL SELECT 'customers_silver', '_source_file', count(*) FILTER (WHERE _source_file IS NULL) FROM customers_silver
  UNION ALL SELECT 'customers_silver', '_ingested_at', 0
  UNION ALL SELECT 'orders_silver', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM orders_silver
  UNION ALL SELECT 'orders_silver', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM orders_silver
  UNION ALL SELECT 'orders_silver', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM orders_silver
  UNION ALL SELECT 'orders_silver', 'city', count(*) FILTER (WHERE city IS NULL) FROM orders_silver
  UNION ALL SELECT 'orders_silver', 'region', count(*) FILTER (WHERE region IS NULL) FROM orders_silver
  UNION ALL SELECT 'orders_silver', '_source_file', count(*) FILTER (WHERE _source_file IS NULL) FROM orders_silver
  UNION ALL SELECT 'orders_silver', '_ingested_at', 0
  UNION ALL SELECT 'customers_current', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM cdc_current
  UNION ALL SELECT 'customers_current', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM cdc_current
  UNION ALL SELECT 'customers_current', 'city', count(*) FILTER (WHERE city IS NULL) FROM cdc_current
  UNION ALL SELECT 'customers_current', 'customer_email', count(*) FILTER (WHERE customer_email IS NULL) FROM cdc_current),
contract_columns AS (SELECT table_name, unnest(columns) AS col FROM data_contracts)
SELECT c.table_name, c.col.name AS column_name, c.col."type" AS contract_type, t.actual_type,
       CASE WHEN t.actual_type IS NULL THEN false
            WHEN c.col."type" = 'integer' THEN t.actual_type = 'int'
            WHEN c.col."type" = 'long' THEN t.actual_type = 'bigint'
            WHEN c.col."type" = 'string' THEN t.actual_type = 'string'
            WHEN c.col."type" = 'decimal' THEN t.actual_type LIKE 'decimal(%'
            WHEN c.col."type" = 'timestamp' THEN t.actual_type = 'timestamp'
            WHEN c.col."type" = 'boolean' THEN t.actual_type = 'boolean'
            WHEN c.col."type" = 'date' THEN t.actual_type = 'date'
            WHEN c.col."type" = 'double' THEN t.actual_type = 'double'
            ELSE false END AS type_ok,
       CAST(CASE WHEN t.actual_type IS NOT NULL THEN n.n END AS BIGINT) AS null_count,
       (t.actual_type IS NOT NULL AND (c.col.nullable OR n.n = 0)) AS nullable_ok
FROM contract_columns c
LEFT JOIN table_types t ON t.table_name = c.table_name AND t.column_name = c.col.name
LEFT JOIN null_counts n ON n.table_name = c.table_name AND n.column_name = c.col.name
"""

SPEC_SQL["contract_strict"] = CONTRACT_STRICT_SQL

# Landed files. Fields split at commas outside double quotes: split the line at quotes, mask the
# commas of the quoted pieces (even positions), split at the remaining commas, unmask.
_FIELDS = ("list_transform(string_split(array_to_string(list_transform(string_split({x}, '\"'), "
           "lambda p, i: CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1)) ELSE p END), ''), ','), "
           "lambda f: CASE WHEN replace(f, chr(1), ',') <> '' THEN replace(f, chr(1), ',') END)")

_LANDING = r"""
WITH
first_arrivals AS (
  SELECT file_path, arrived_at, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, content) AS rn FROM landing_files)
  WHERE rn = 1),
split_lines AS (
  SELECT file_path, arrived_at, string_split(regexp_replace(content, '\r?\n$', ''), chr(10)) AS raw_lines
  FROM first_arrivals),
files AS (
  SELECT file_path, arrived_at,
         list_transform(raw_lines, lambda x, i: CASE WHEN i < len(raw_lines) THEN regexp_replace(x, '\r$', '') ELSE x END)
           AS ls
  FROM split_lines),
headed AS (
  SELECT file_path, arrived_at, ls, """ + _FIELDS.format(x="ls[1]") + r""" AS header FROM files),
data_lines AS (
  SELECT file_path, arrived_at, header, unnest(ls[2:]) AS line FROM headed),
raw_values AS (
  SELECT file_path, arrived_at, header, """ + _FIELDS.format(x="line") + r""" AS f FROM data_lines),
bound AS (
  SELECT file_path, arrived_at,
         f[list_position(header, 'order_id')] AS order_id,
         f[list_position(header, 'customer_id')] AS customer_id,
         f[list_position(header, 'amount')] AS raw_amount,
         f[list_position(header, 'order_date')] AS raw_date,
         f[list_position(header, 'region')] AS region,
         f[list_position(header, 'channel')] AS channel
  FROM raw_values),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(raw_amount, '[+-]?[0-9]{1,8}([.][0-9]+)?')
              THEN TRY_CAST(raw_amount AS DECIMAL(10,2)) END AS amount,
         CASE WHEN regexp_full_match(raw_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(raw_date AS DATE) END
           AS order_date
  FROM bound),
bronze AS (
  SELECT file_path, arrived_at, order_id, customer_id, amount, order_date, region, channel, raw_amount, raw_date,
         CASE WHEN (raw_amount IS NOT NULL AND amount IS NULL) OR (raw_date IS NOT NULL AND order_date IS NULL)
              THEN '{' || concat_ws(',',
                     CASE WHEN raw_amount IS NOT NULL AND amount IS NULL THEN '"amount":' || to_json(raw_amount) END,
                     CASE WHEN raw_date IS NOT NULL AND order_date IS NULL THEN '"order_date":' || to_json(raw_date) END)
                   || '}' END AS _rescued_data
  FROM typed),
silver AS (SELECT * FROM bronze WHERE _rescued_data IS NULL AND order_id IS NOT NULL),
rescued AS (SELECT * FROM bronze WHERE _rescued_data IS NOT NULL)
"""

LANDING_RUN_SQL = _LANDING + """
SELECT 'orders_autoloader_bronze' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bronze
UNION ALL SELECT 'orders_autoloader_silver', count(*) FROM silver
UNION ALL SELECT 'orders_autoloader_rescued', count(*) FROM rescued
UNION ALL SELECT 'dropped_null_order_id', count(*) FROM bronze WHERE order_id IS NULL AND _rescued_data IS NULL
"""

LANDING_FILE_AUDIT_SQL = _LANDING + r"""
, arrivals AS (SELECT DISTINCT file_path, arrived_at, content FROM landing_files),
arrival_lines AS (
  SELECT file_path, arrived_at, string_split(regexp_replace(content, '\r?\n$', ''), chr(10)) AS ls FROM arrivals),
per_file AS (
  SELECT file_path, arrived_at, count(*) FILTER (WHERE _rescued_data IS NOT NULL) AS rescued,
         count(*) FILTER (WHERE order_id IS NULL AND _rescued_data IS NULL) AS dropped
  FROM bronze GROUP BY file_path, arrived_at)
SELECT a.file_path, a.arrived_at,
       CASE WHEN fa.file_path IS NOT NULL THEN 'ingested' ELSE 'ignored' END AS status,
       CAST(CASE WHEN regexp_replace(a.ls[1], '\r$', '') = '' THEN 0
                 ELSE len(""" + _FIELDS.format(x="regexp_replace(a.ls[1], '\\r$', '')") + r""") END AS INTEGER)
         AS header_columns,
       CAST(greatest(len(a.ls) - 1, 0) AS BIGINT) AS data_lines,
       CAST(CASE WHEN fa.file_path IS NOT NULL THEN coalesce(p.rescued, 0) ELSE 0 END AS BIGINT) AS rescued,
       CAST(CASE WHEN fa.file_path IS NOT NULL THEN coalesce(p.dropped, 0) ELSE 0 END AS BIGINT) AS dropped
FROM arrival_lines a
LEFT JOIN first_arrivals fa ON fa.file_path = a.file_path AND fa.arrived_at = a.arrived_at
LEFT JOIN per_file p ON p.file_path = a.file_path AND p.arrived_at = a.arrived_at
"""

SCHEMA_REGISTRY_SQL = _LANDING + """
, names AS (SELECT DISTINCT file_path, arrived_at, unnest(header) AS column_name FROM headed)
SELECT column_name, arg_min(file_path, (arrived_at, file_path)) AS first_file, min(arrived_at) AS first_seen_at,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM names WHERE column_name IS NOT NULL GROUP BY column_name
"""

SCHEMA_DRIFT_ALERTS_SQL = _LANDING + """
, sets AS (
  SELECT file_path, arrived_at, list_sort(list_distinct(list_filter(header, lambda x: x IS NOT NULL))) AS s
  FROM headed),
ordered AS (SELECT *, lag(s) OVER (ORDER BY arrived_at, file_path) AS p FROM sets)
SELECT file_path, arrived_at,
       list_sort(list_filter(s, lambda x: NOT list_contains(p, x))) AS added_columns,
       list_sort(list_filter(p, lambda x: NOT list_contains(s, x))) AS removed_columns
FROM ordered WHERE p IS NOT NULL AND p <> s
"""

RESCUED_COLUMN_SUMMARY_SQL = _LANDING + """
SELECT 'amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT raw_amount) AS BIGINT) AS distinct_values
FROM rescued WHERE raw_amount IS NOT NULL AND amount IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'order_date', count(*), count(DISTINCT raw_date)
FROM rescued WHERE raw_date IS NOT NULL AND order_date IS NULL HAVING count(*) > 0
"""

LANDING_LATE_ORDERS_SQL = _LANDING + """
SELECT file_path, order_id, order_date, arrived_at,
       CAST(date_diff('day', order_date, CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER) AS days_late
FROM silver WHERE date_diff('day', order_date, CAST(timezone('UTC', arrived_at) AS DATE)) > 30
"""

LANDING_DUPLICATE_ORDERS_SQL = _LANDING + """
SELECT order_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM bronze WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

LANDING_DAILY_TOTALS_SQL = _LANDING + """
SELECT order_date, CAST(count(*) AS BIGINT) AS orders, CAST(count(amount) AS BIGINT) AS priced_orders,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM silver GROUP BY order_date
"""

SPEC_SQL.update({
    "landing_run": LANDING_RUN_SQL,
    "landing_file_audit": LANDING_FILE_AUDIT_SQL,
    "schema_registry": SCHEMA_REGISTRY_SQL,
    "schema_drift_alerts": SCHEMA_DRIFT_ALERTS_SQL,
    "rescued_column_summary": RESCUED_COLUMN_SUMMARY_SQL,
    "landing_late_orders": LANDING_LATE_ORDERS_SQL,
    "landing_duplicate_orders": LANDING_DUPLICATE_ORDERS_SQL,
    "landing_daily_totals": LANDING_DAILY_TOTALS_SQL,
})

_LANDING_COLUMNS = "order_id, customer_id, amount, order_date, region, channel, _rescued_data"
SPEC_SQL_WITHOUT_RUN_TIME.update({
    "landing_bronze": _LANDING + f"SELECT {_LANDING_COLUMNS} FROM bronze",
    "landing_silver": _LANDING + f"SELECT {_LANDING_COLUMNS} FROM silver",
    "landing_rescued": _LANDING + f"SELECT {_LANDING_COLUMNS} FROM rescued",
})

# A full refresh rebuilds every table from the whole input: the counts of a first run.
FULL_REFRESH_SQL = _COUNTS + "," + _LANDING.replace("WITH", "", 1) + """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM counts
UNION ALL SELECT 'orders_autoloader_bronze', count(*) FROM bronze
UNION ALL SELECT 'orders_autoloader_silver', count(*) FROM silver
UNION ALL SELECT 'orders_autoloader_rescued', count(*) FROM rescued
"""

SPEC_SQL["full_refresh"] = FULL_REFRESH_SQL


RULE_CHANGE_PREVIEW_SQL = _BASE + r"""
, cust AS (
  SELECT customer_id AS row_id, _source_file AS source_file, _line_no AS line_no, trim(customer_name, ' ') AS n
  FROM customers_bronze),
judged AS (
  SELECT row_id, source_file, line_no,
         nullif(concat_ws(', ', CASE WHEN row_id IS NULL THEN 'VALID_CUSTOMER_ID' END,
                                CASE WHEN n IS NULL THEN 'VALID_CUSTOMER_NAME' END), '') AS old_reason,
         nullif(concat_ws(', ', CASE WHEN row_id IS NULL OR row_id <= 0 THEN 'VALID_CUSTOMER_ID' END,
                                CASE WHEN n IS NULL OR n = '' THEN 'VALID_CUSTOMER_NAME' END), '') AS new_reason
  FROM cust)
SELECT 'customers' AS entity, * FROM judged WHERE old_reason IS DISTINCT FROM new_reason
"""

_DELIVERED = _BASE.replace("FROM customer_rows", "FROM customer_deliveries").replace(
    "FROM order_rows", "FROM order_deliveries")

INCREMENTAL_RUN_SQL = _DELIVERED + "SELECT * FROM gold"

COSMETIC_CHANGES_SQL = _BASE.replace("FROM customer_feed", "FROM customer_edits") + r"""
, one AS (
  SELECT customer_id, sequence_num, coalesce(change_type = 'DELETE', false) AS gone, customer_name, city, customer_email
  FROM feed_bronze WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, sequence_num ORDER BY gone DESC, customer_name DESC NULLS LAST,
                             city DESC NULLS LAST, customer_email DESC NULLS LAST) = 1),
beside AS (
  SELECT *, lag(customer_name) OVER w AS n0, lag(city) OVER w AS c0, lag(customer_email) OVER w AS e0, lag(gone) OVER w AS g0
  FROM one WINDOW w AS (PARTITION BY customer_id ORDER BY sequence_num)),
retyped AS (
  SELECT * FROM beside WHERE NOT gone AND NOT g0
    AND lower(trim(customer_name, ' ')) IS NOT DISTINCT FROM lower(trim(n0, ' '))
    AND lower(trim(city, ' ')) IS NOT DISTINCT FROM lower(trim(c0, ' '))
    AND lower(trim(customer_email, ' ')) IS NOT DISTINCT FROM lower(trim(e0, ' '))),
cells AS (
  SELECT customer_id, sequence_num, 'customer_name' AS column_name, n0 AS old_value, customer_name AS new_value FROM retyped
  UNION ALL SELECT customer_id, sequence_num, 'city', c0, city FROM retyped
  UNION ALL SELECT customer_id, sequence_num, 'customer_email', e0, customer_email FROM retyped)
SELECT *, trim(old_value, ' ') <> trim(new_value, ' ') AS case_differs, lower(old_value) <> lower(new_value) AS spaces_differ
FROM cells WHERE old_value IS DISTINCT FROM new_value
"""

TABLE_FRESHNESS_SQL = _EVENTS + r"""
, refreshed AS (
  SELECT DISTINCT e.flow_name AS table_name, p.pipeline_name, r.update_id, r.ended_at
  FROM evp e JOIN runs r ON r.update_id IS NOT DISTINCT FROM e.update_id
  JOIN pipes p ON p.update_id IS NOT DISTINCT FROM r.update_id
  WHERE e.event_type = 'flow_progress' AND e.status = 'COMPLETED' AND r.final_state = 'COMPLETED'),
gaps AS (
  SELECT *, date_sub('second', lag(ended_at) OVER (PARTITION BY table_name, pipeline_name ORDER BY ended_at), ended_at) AS gap
  FROM refreshed)
SELECT c.table_name, g.pipeline_name, c.owner, c.consumer, CAST(count(g.ended_at) AS BIGINT) AS refreshes,
       max(g.ended_at) AS last_refreshed_at,
       CAST(date_sub('second', max(g.ended_at), (SELECT max(ts) FROM ev)) AS BIGINT) AS stale_seconds,
       CAST(max(g.gap) AS BIGINT) AS longest_gap_seconds
FROM data_contracts c LEFT JOIN gaps g USING (table_name) GROUP BY ALL
"""

# Completed runs in order, the files that they read, and every delivered row that each run reads.
_RUN_ROWS = _DELIVERED + _EVENTS.replace("WITH", ",", 1) + r"""
, read AS (SELECT DISTINCT update_id, source_file FROM run_sources),
ordered AS (
  SELECT p.pipeline_name, r.update_id, r.started_at,
         row_number() OVER (PARTITION BY p.pipeline_name ORDER BY r.started_at, r.update_id) AS i
  FROM runs r JOIN pipes p USING (update_id)
  WHERE r.final_state = 'COMPLETED' AND r.update_id IN (SELECT update_id FROM read)),
delivered AS (
  SELECT 'customers_silver' AS table_name, 'customers' AS entity, customer_id AS row_id, _source_file AS source_file FROM customers_silver
  UNION ALL SELECT 'customers_rejected', 'customers', customer_id, _source_file FROM customers_rejected
  UNION ALL SELECT 'orders_silver', 'orders', order_id, _source_file FROM orders_silver
  UNION ALL SELECT 'orders_rejected', 'orders', order_id, _source_file FROM orders_rejected)
"""

QUARANTINE_GROWTH_SQL = _RUN_ROWS + r"""
, bad AS (SELECT source_file, count(*) AS n FROM delivered WHERE table_name LIKE '%rejected' GROUP BY 1),
now AS (SELECT o.pipeline_name, o.i, o.update_id, source_file FROM ordered o JOIN read USING (update_id))
SELECT n.update_id, n.source_file, n.pipeline_name, CAST(bad.n AS BIGINT) AS row_change
FROM now n JOIN bad USING (source_file)
WHERE NOT EXISTS (SELECT 1 FROM now b WHERE b.pipeline_name = n.pipeline_name AND b.i = n.i - 1 AND b.source_file = n.source_file)
UNION ALL
SELECT o.update_id, b.source_file, o.pipeline_name, CAST(-bad.n AS BIGINT)
FROM ordered o JOIN now b ON b.pipeline_name = o.pipeline_name AND b.i = o.i - 1 JOIN bad USING (source_file)
WHERE NOT EXISTS (SELECT 1 FROM now n WHERE n.update_id = o.update_id AND n.source_file = b.source_file)
"""

QUARANTINE_AGE_SQL = _RUN_ROWS + r"""
, seen AS (
  SELECT entity, row_id, pipeline_name, i, update_id, started_at, bool_or(table_name LIKE '%rejected') AS held
  FROM delivered JOIN read USING (source_file) JOIN ordered USING (update_id)
  WHERE row_id IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT *, lead(started_at) OVER w AS next_at, row_number() OVER w AS k,
         row_number() OVER (PARTITION BY entity, row_id, pipeline_name, held ORDER BY i) AS kh
  FROM seen WINDOW w AS (PARTITION BY entity, row_id, pipeline_name ORDER BY i)),
stays AS (
  SELECT entity, row_id, arg_min(update_id, i) AS first_update_id, pipeline_name, CAST(count(*) AS BIGINT) AS runs,
         min(started_at) AS first_run_at, max(started_at) AS last_run_at,
         max(CASE WHEN next_at IS NULL THEN NULL ELSE next_at END) AS next_max, bool_or(next_at IS NULL) AS open
  FROM placed WHERE held GROUP BY entity, row_id, pipeline_name, k - kh)
SELECT entity, row_id, first_update_id, pipeline_name, runs, first_run_at, last_run_at,
       CASE WHEN NOT open THEN next_max END AS released_at,
       CAST(date_sub('second', first_run_at, CASE WHEN open THEN last_run_at ELSE next_max END) AS BIGINT) AS stay_seconds
FROM stays
"""

GUARDED_PUBLISH_SQL = _RUN_ROWS + r"""
, counted AS (
  SELECT o.pipeline_name, o.i, o.update_id, t.table_name,
         (SELECT count(*) FROM delivered d JOIN read USING (source_file)
          WHERE read.update_id = o.update_id AND d.table_name = t.table_name) AS row_count
  FROM ordered o, (SELECT unnest(['customers_silver', 'customers_rejected', 'orders_silver', 'orders_rejected']) AS table_name) t),
checked AS (
  SELECT *, lag(row_count) OVER (PARTITION BY pipeline_name, table_name ORDER BY i) AS previous_count,
         coalesce(5 * abs(row_count - previous_count) <= previous_count, true) AS passed FROM counted),
published AS (SELECT pipeline_name, i, update_id FROM checked GROUP BY ALL HAVING bool_and(passed))
SELECT pipeline_name, update_id, table_name, CAST(row_count AS BIGINT) AS row_count,
       CAST(previous_count AS BIGINT) AS previous_count, passed,
       (SELECT arg_max(p.update_id, p.i) FROM published p WHERE p.pipeline_name = c.pipeline_name AND p.i <= c.i) AS visible_update_id
FROM checked c
"""

SPEC_SQL.update({
    "rule_change_preview": RULE_CHANGE_PREVIEW_SQL,
    "cosmetic_changes": COSMETIC_CHANGES_SQL,
    "table_freshness": TABLE_FRESHNESS_SQL,
    "quarantine_growth": QUARANTINE_GROWTH_SQL,
    "quarantine_age": QUARANTINE_AGE_SQL,
    "guarded_publish": GUARDED_PUBLISH_SQL,
    "incremental_run": INCREMENTAL_RUN_SQL,
})

ORDER_CUSTOMER_VERSIONS_SQL = _BASE + "," + _LANDING.replace("WITH", "", 1) + r"""
, placed AS (
  SELECT order_id, customer_id, order_date, amount,
         CASE WHEN regexp_full_match(customer_id, 'C[+-]?[0-9]+') THEN TRY_CAST(customer_id[2:] AS BIGINT) END AS k
  FROM silver),
known AS (
  SELECT q.k, q.order_date, f.customer_name, f.city, coalesce(f.change_type = 'DELETE', false) AS gone
  FROM (SELECT DISTINCT k, order_date FROM placed) q
  JOIN feed_bronze f ON f.customer_id = q.k AND CAST(timezone('UTC', f.delivered_at) AS DATE) <= q.order_date
  WHERE f.sequence_num IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q.k, q.order_date ORDER BY f.sequence_num DESC, gone DESC,
    f.customer_name DESC NULLS LAST, f.city DESC NULLS LAST, f.customer_email DESC NULLS LAST) = 1)
SELECT p.order_id, p.customer_id, p.order_date, p.amount, n.customer_name, n.city,
       CASE WHEN n.k IS NULL THEN NULL WHEN trim(n.city, ' ') IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END
         AS customer_region
FROM placed p LEFT JOIN (SELECT * FROM known WHERE NOT gone) n ON n.k = p.k AND n.order_date = p.order_date
"""

# The whole gold table of every run, compared with that of the run before.
GOLD_CHANGE_FEED_SQL = _RUN_ROWS + r"""
, run_totals AS (
  SELECT o.update_id, s.customer_id, count(*) AS order_count, sum(s.amount) AS total_amount
  FROM orders_silver s JOIN read ON read.source_file = s._source_file JOIN ordered o USING (update_id) GROUP BY ALL),
run_gold AS (
  SELECT o.pipeline_name, o.i, c.customer_id, c.customer_name, c.city, c.region,
         CAST(coalesce(t.order_count, 0) AS BIGINT) AS order_count,
         CAST(coalesce(t.total_amount, 0) AS DECIMAL(20,2)) AS total_amount, count(*) AS n
  FROM customers_silver c JOIN read ON read.source_file = c._source_file JOIN ordered o USING (update_id)
  LEFT JOIN run_totals t ON t.update_id = o.update_id AND t.customer_id = c.customer_id GROUP BY ALL),
signed AS (
  SELECT * FROM run_gold
  UNION ALL SELECT pipeline_name, i + 1, customer_id, customer_name, city, region, order_count, total_amount, -n FROM run_gold)
SELECT s.pipeline_name, o.update_id, customer_id, customer_name, city, region, order_count, total_amount,
       CAST(sum(n) AS BIGINT) AS copies_change
FROM signed s JOIN ordered o ON o.pipeline_name = s.pipeline_name AND o.i = s.i
GROUP BY ALL HAVING sum(n) <> 0
"""

_KEPT_FILES = "(SELECT * FROM {0} WHERE source_file <> (SELECT max(source_file) FROM {0}))"
DELIVERY_WITHDRAWAL_SQL = r"""
WITH states AS (
  SELECT *, 0 AS later FROM (""" + INCREMENTAL_RUN_SQL + r""")
  UNION ALL SELECT *, 1 FROM (""" + INCREMENTAL_RUN_SQL.replace(
    "FROM customer_deliveries", "FROM " + _KEPT_FILES.format("customer_deliveries")).replace(
    "FROM order_deliveries", "FROM " + _KEPT_FILES.format("order_deliveries")) + r""")),
changed AS (
  SELECT customer_id FROM states GROUP BY customer_id, customer_name, city, region, order_count, total_amount
  HAVING count(*) FILTER (WHERE later = 0) <> count(*) FILTER (WHERE later = 1))
SELECT customer_id, CAST(count(*) FILTER (WHERE later = 0) AS BIGINT) AS gold_rows_before,
       CAST(count(*) FILTER (WHERE later = 1) AS BIGINT) AS gold_rows_after,
       max(order_count) FILTER (WHERE later = 0) AS order_count_before, max(order_count) FILTER (WHERE later = 1) AS order_count_after,
       max(total_amount) FILTER (WHERE later = 0) AS total_before, max(total_amount) FILTER (WHERE later = 1) AS total_after
FROM states WHERE customer_id IN (SELECT customer_id FROM changed) GROUP BY customer_id
"""

QUARANTINE_REPAIR_SQL = _BASE + r"""
, mended AS (
  SELECT r.customer_id, trim(coalesce(r.customer_name, c.customer_name), ' ') AS customer_name,
         trim(coalesce(r.city, c.city), ' ') AS city, coalesce(r.customer_email, c.customer_email) AS customer_email,
         concat_ws(', ', CASE WHEN r.customer_name IS NULL AND c.customer_name IS NOT NULL THEN 'customer_name' END,
                         CASE WHEN r.city IS NULL AND c.city IS NOT NULL THEN 'city' END,
                         CASE WHEN r.customer_email IS NULL AND c.customer_email IS NOT NULL THEN 'customer_email' END)
           AS repaired_columns
  FROM customers_rejected r JOIN cdc_current c USING (customer_id))
SELECT m.customer_id, m.customer_name, m.city, m.customer_email,
       CASE WHEN m.city IN ('Oslo', 'Bergen', 'Trondheim') THEN 'NO' ELSE 'UNKNOWN' END AS region, m.repaired_columns,
       CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count, CAST(coalesce(o.total_amount, 0) AS DECIMAL(20,2)) AS total_amount
FROM mended m LEFT JOIN order_rollup o USING (customer_id) WHERE m.customer_name IS NOT NULL
"""

SPEC_SQL.update({
    "order_customer_versions": ORDER_CUSTOMER_VERSIONS_SQL,
    "gold_change_feed": GOLD_CHANGE_FEED_SQL,
    "delivery_withdrawal": DELIVERY_WITHDRAWAL_SQL,
    "quarantine_repair": QUARANTINE_REPAIR_SQL,
})
