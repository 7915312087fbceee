"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names (``lake_objects``, ``cdc_messages``, ``ingest_ledger``,
``latency_log``, ``stock_adjustments``). Tests run them with DuckDB and compare
the Spark jobs' results with them. Shared steps are common table expressions
spelled out once below and prefixed to each query.
"""

from __future__ import annotations

from changelake.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_TABLES = "('users', 'products', 'inventory', 'orders', 'order_items')"

# Candidates and decoded records (one row per candidate), dense arrival sequence.
DECODED_CTE = f"""
lake_lines AS (
    SELECT regexp_extract(o.object_name, '^raw/([^/]+)/', 1) AS table_name,
           o.object_name,
           CAST(u.line_no AS BIGINT) AS line_no,
           trim(u.raw_line, {_WS}) AS text
    FROM lake_objects o, unnest(string_split(o.content, chr(10))) WITH ORDINALITY AS u(raw_line, line_no)
    WHERE regexp_extract(o.object_name, '^raw/([^/]+)/', 1) IN {_TABLES}
),
shop_msgs AS (
    SELECT DISTINCT topic, "partition", "offset", value
    FROM cdc_messages
    WHERE topic IN ('shop.public.users', 'shop.public.products', 'shop.public.inventory',
                    'shop.public.orders', 'shop.public.order_items')
      AND value IS NOT NULL
),
candidates AS (
    SELECT table_name, 'lake' AS origin, object_name, line_no,
           CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset", text
    FROM lake_lines WHERE text <> ''
    UNION ALL
    SELECT table_name, 'broker', NULL, NULL, "partition", "offset", text
    FROM (SELECT substr(topic, 13) AS table_name, "partition", "offset",
                 trim(decode(value), {_WS}) AS text FROM shop_msgs)
    WHERE text <> ''
),
validated AS (
    SELECT *, coalesce(json_valid(text), false) AS _valid FROM candidates
),
checked AS (
    SELECT * EXCLUDE (_valid, _json),
           coalesce(json_type(_json) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(_json) = 'OBJECT' THEN _json END AS obj
    FROM (SELECT *, CASE WHEN _valid THEN text END AS _json FROM validated)
),
classified AS (
    SELECT *,
           CASE WHEN json_type(obj, '$.after') = 'OBJECT' THEN json_extract(obj, '$.after')
                WHEN json_type(obj, '$.before') = 'OBJECT' THEN json_extract(obj, '$.before')
           END AS image
    FROM checked
),
decoded AS (
    SELECT table_name, origin, object_name, line_no, "partition", "offset",
           json_extract_string(obj, '$.op') AS op,
           CAST(json_extract(obj, '$.ts_ms') AS BIGINT) AS ts_ms,
           coalesce(json_extract_string(obj, '$.op') = 'd', false) AS is_deleted,
           CAST(image ->> (CASE table_name WHEN 'users' THEN 'user_id'
                                         WHEN 'orders' THEN 'order_id'
                                         WHEN 'order_items' THEN 'order_item_id'
                                         ELSE 'product_id' END) AS BIGINT) AS row_key,
           image,
           row_number() OVER (
               ORDER BY array_position(['users', 'products', 'inventory', 'orders', 'order_items'], table_name),
                        CASE origin WHEN 'lake' THEN 0 ELSE 1 END,
                        object_name, line_no, "partition", "offset") AS seq
    FROM classified
    WHERE image IS NOT NULL
)"""


def _ts(field: str) -> str:
    return f"make_timestamp(CAST(image ->> '{field}' AS BIGINT))"


_TYPED = {
    "users": f"""CAST(image ->> 'user_id' AS BIGINT) AS user_id, image ->> 'email' AS email,
        image ->> 'full_name' AS full_name, {_ts('signup_at')} AS signup_at, {_ts('updated_at')} AS updated_at""",
    "products": f"""CAST(image ->> 'product_id' AS BIGINT) AS product_id, image ->> 'sku' AS sku,
        image ->> 'name' AS name, image ->> 'category' AS category, CAST(image ->> 'price' AS DOUBLE) AS price,
        {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at""",
    "inventory": f"""CAST(image ->> 'product_id' AS BIGINT) AS product_id,
        CAST(image ->> 'quantity' AS BIGINT) AS quantity, {_ts('updated_at')} AS updated_at""",
    "orders": f"""CAST(image ->> 'order_id' AS BIGINT) AS order_id, CAST(image ->> 'user_id' AS BIGINT) AS user_id,
        image ->> 'status' AS status, CAST(image ->> 'total_amount' AS DOUBLE) AS total_amount,
        {_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at""",
    "order_items": f"""CAST(image ->> 'order_item_id' AS BIGINT) AS order_item_id,
        CAST(image ->> 'order_id' AS BIGINT) AS order_id, CAST(image ->> 'product_id' AS BIGINT) AS product_id,
        CAST(image ->> 'quantity' AS BIGINT) AS quantity, CAST(image ->> 'unit_price' AS DOUBLE) AS unit_price,
        {_ts('created_at')} AS created_at""",
}
_KEYS = {"users": "user_id", "products": "product_id", "inventory": "product_id",
         "orders": "order_id", "order_items": "order_item_id"}
_COLS = {
    "users": "user_id, email, full_name, signup_at, updated_at",
    "products": "product_id, sku, name, category, price, created_at, updated_at",
    "inventory": "product_id, quantity, updated_at",
    "orders": "order_id, user_id, status, total_amount, created_at, updated_at",
    "order_items": "order_item_id, order_id, product_id, quantity, unit_price, created_at",
}


def _raw_cte(t: str) -> str:
    return f"""raw_{t} AS (
    SELECT {_TYPED[t]}, op AS __op, ts_ms AS __ts_ms, seq AS __seq, is_deleted AS __deleted
    FROM decoded WHERE table_name = '{t}'
)"""


def _stg_cte(t: str) -> str:
    return f"""stg_{t} AS (
    SELECT {_COLS[t]} FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEYS[t]} ORDER BY __ts_ms DESC NULLS LAST, __seq DESC) AS _rn
        FROM raw_{t} WHERE NOT __deleted)
    WHERE _rn = 1
)"""


def _live_cte(t: str) -> str:
    return f"""live_{t} AS (
    SELECT {_COLS[t]} FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEYS[t]} ORDER BY __ts_ms DESC NULLS LAST, __seq DESC) AS _rn
        FROM raw_{t})
    WHERE _rn = 1 AND NOT __deleted
)"""


_ALL = ("users", "products", "inventory", "orders", "order_items")
STATE_CTE = DECODED_CTE + "".join(
    f",\n{_raw_cte(t)},\n{_stg_cte(t)},\n{_live_cte(t)}" for t in _ALL
)

MARTS_CTE = STATE_CTE + """,
fct_daily_sales AS (
    SELECT CAST(date_trunc('day', created_at) AS TIMESTAMP) AS order_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
           -- average in integer cents, halves away from zero
           CAST(sign(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT))
                * ((abs(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) * 100 AS HUGEINT)) * 2
                    + count(DISTINCT order_id)) // (2 * count(DISTINCT order_id))) AS DOUBLE) / 100.0
               AS avg_order_value
    FROM stg_orders GROUP BY 1
),
fct_product_sales AS (
    SELECT s.product_id, p.sku, p.name AS product_name, p.category, s.order_count, s.units_sold, s.revenue,
           i.quantity AS current_stock
    FROM (SELECT product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
                 CAST(sum(quantity) AS BIGINT) AS units_sold,
                 CAST(sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
          FROM stg_order_items GROUP BY product_id) s
    JOIN stg_products p ON p.product_id = s.product_id
    LEFT JOIN stg_inventory i ON i.product_id = s.product_id
),
mart_user_purchase_summary AS (
    SELECT u.user_id, u.full_name, u.email,
           CAST(coalesce(o.total_orders, 0) AS BIGINT) AS total_orders,
           CAST(coalesce(o.value, 0) AS DOUBLE) AS lifetime_value,
           o.first_order_at, o.last_order_at,
           coalesce(o.total_orders, 0) > 1 AS is_repeat_customer
    FROM stg_users u
    LEFT JOIN (SELECT user_id, count(DISTINCT order_id) AS total_orders,
                      sum(CAST(total_amount AS DECIMAL(18,2))) AS value,
                      min(created_at) AS first_order_at, max(created_at) AS last_order_at
               FROM stg_orders WHERE user_id IS NOT NULL GROUP BY user_id) o ON o.user_id = u.user_id
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


CDC_DECODE = _with(
    DECODED_CTE,
    'SELECT table_name, origin, object_name, line_no, "partition", "offset", op, ts_ms, is_deleted, row_key '
    "FROM decoded",
)
ARRIVAL_SEQUENCE = _with(
    DECODED_CTE, 'SELECT table_name, origin, object_name, line_no, "partition", "offset", seq FROM decoded'
)
BAD_CHANGE_LINES = _with(
    DECODED_CTE,
    """SELECT table_name, origin, object_name, line_no, "partition", "offset",
       CASE WHEN NOT is_object THEN 'not_json' ELSE 'no_image' END AS reason, text AS raw_text
    FROM classified WHERE image IS NULL""",
)
LAKE_SCAN = _with(
    DECODED_CTE,
    """SELECT table_name, object_name,
       TRY_CAST(regexp_extract(object_name, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS dt, line_no, text AS line
    FROM lake_lines WHERE text <> ''""",
)
PENDING_LAKE_OBJECTS = f"""
SELECT object_name, regexp_extract(object_name, '^raw/([^/]+)/', 1) AS table_name, uploaded_at, size_bytes
FROM lake_objects
WHERE regexp_extract(object_name, '^raw/([^/]+)/', 1) IN {_TABLES}
  AND object_name NOT IN (SELECT object_name FROM ingest_ledger)
"""
TOPIC_ROUTING = """
SELECT DISTINCT topic, regexp_extract(topic, '[^.]*$', 0) AS table_name, "partition", "offset",
       decode(value) AS value
FROM cdc_messages
WHERE regexp_matches(topic, '^shop\\..*') AND value IS NOT NULL
"""

STAGED = {f"stg_{t}": _with(STATE_CTE, f"SELECT * FROM stg_{t}") for t in _ALL}
LIVE = {f"live_{t}": _with(STATE_CTE, f"SELECT * FROM live_{t}") for t in _ALL}

OPEN_ORDERS = _with(
    STATE_CTE,
    """SELECT order_id, user_id, status, created_at, updated_at FROM stg_orders
    WHERE status IS NOT NULL AND status NOT IN ('DELIVERED', 'CANCELLED')""",
)

FCT_DAILY_SALES = _with(MARTS_CTE, "SELECT * FROM fct_daily_sales")
FCT_PRODUCT_SALES = _with(MARTS_CTE, "SELECT * FROM fct_product_sales")
MART_USER_PURCHASE_SUMMARY = _with(MARTS_CTE, "SELECT * FROM mart_user_purchase_summary")
SALES_SCORECARD = _with(
    MARTS_CTE,
    """SELECT (SELECT CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) FROM fct_daily_sales) AS total_revenue,
              (SELECT CAST(sum(order_count) AS BIGINT) FROM fct_daily_sales) AS total_orders,
              (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_repeat_customer) / count(*) END
               FROM mart_user_purchase_summary) AS repeat_purchase_rate""",
)
CATEGORY_SALES = _with(
    MARTS_CTE,
    """SELECT category, CAST(count(*) AS BIGINT) AS product_count, CAST(sum(units_sold) AS BIGINT) AS units_sold,
              CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS revenue
    FROM fct_product_sales GROUP BY category""",
)
REVENUE_TREND = _with(MARTS_CTE, "SELECT order_date, revenue FROM fct_daily_sales ORDER BY order_date NULLS LAST")
TOP_PRODUCTS = _with(
    MARTS_CTE
    + """,
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, *
    FROM fct_product_sales
)""",
    """SELECT rank, product_id, product_name, category, revenue FROM ranked WHERE rank <= 10
    UNION ALL
    SELECT NULL, NULL, 'others', NULL, CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE)
    FROM ranked WHERE rank > 10 HAVING count(*) > 0""",
)
TOP_REPEAT_CUSTOMERS = _with(
    MARTS_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, user_id) AS INTEGER) AS rank,
              user_id, full_name, email, total_orders, lifetime_value
    FROM mart_user_purchase_summary WHERE is_repeat_customer
    ORDER BY lifetime_value DESC, user_id LIMIT 10""",
)

CHECK_UNIQUE = _with(
    STATE_CTE,
    "SELECT email AS value, count(*) AS n FROM stg_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1",
)
CHECK_NOT_NULL = _with(STATE_CTE, "SELECT order_id FROM stg_orders WHERE user_id IS NULL")
CHECK_ACCEPTED_VALUES = _with(
    STATE_CTE,
    """SELECT status AS value, count(*) AS n FROM stg_orders
    WHERE status IS NOT NULL AND status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED')
    GROUP BY status""",
)
_RELATIONSHIPS_CTE = """,
relationship_violations AS (
    SELECT 'orders.user_id->users' AS relationship, order_id AS child_key, user_id AS missing_value
    FROM stg_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items.order_id->orders', order_item_id, order_id
    FROM stg_order_items
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL)
    UNION ALL
    SELECT 'order_items.product_id->products', order_item_id, product_id
    FROM stg_order_items
    WHERE product_id IS NOT NULL
      AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL)
),
order_total_violations AS (
    SELECT o.order_id, o.total_amount AS order_total, CAST(i.items AS DOUBLE) AS items_total
    FROM stg_orders o
    JOIN (SELECT order_id, sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS items
          FROM stg_order_items GROUP BY order_id) i ON i.order_id = o.order_id
    WHERE abs(CAST(o.total_amount AS DECIMAL(18,2)) - i.items) > 0.01
)"""
CHECK_RELATIONSHIPS = _with(STATE_CTE + _RELATIONSHIPS_CTE, "SELECT * FROM relationship_violations")
CHECK_ORDER_TOTALS = _with(STATE_CTE + _RELATIONSHIPS_CTE, "SELECT * FROM order_total_violations")

_KEYED_MODELS = (
    ("stg_users", "user_id"),
    ("stg_products", "product_id"),
    ("stg_inventory", "product_id"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
    ("fct_daily_sales", "order_date"),
    ("fct_product_sales", "product_id"),
    ("mart_user_purchase_summary", "user_id"),
)


def _count_test(name: str, violations_sql: str) -> str:
    return f"SELECT '{name}' AS test_name, CAST(count(*) AS BIGINT) AS failures FROM ({violations_sql})"


_TEST_COUNTS = []
for _model, _col in _KEYED_MODELS:
    _TEST_COUNTS.append(_count_test(
        f"unique_{_model}_{_col}",
        f"SELECT {_col} FROM {_model} WHERE {_col} IS NOT NULL GROUP BY {_col} HAVING count(*) > 1",
    ))
    _TEST_COUNTS.append(_count_test(f"not_null_{_model}_{_col}", f"SELECT 1 FROM {_model} WHERE {_col} IS NULL"))
_TEST_COUNTS += [
    _count_test(
        "accepted_values_stg_orders_status",
        """SELECT status FROM stg_orders WHERE status IS NOT NULL
           AND status NOT IN ('CREATED', 'PAID', 'SHIPPED', 'DELIVERED', 'CANCELLED') GROUP BY status""",
    ),
    _count_test(
        "relationships_stg_orders_user_id",
        "SELECT 1 FROM relationship_violations WHERE relationship = 'orders.user_id->users'",
    ),
    _count_test(
        "relationships_stg_order_items_order_id",
        "SELECT 1 FROM relationship_violations WHERE relationship = 'order_items.order_id->orders'",
    ),
    _count_test(
        "relationships_stg_order_items_product_id",
        "SELECT 1 FROM relationship_violations WHERE relationship = 'order_items.product_id->products'",
    ),
    _count_test("assert_order_total_matches_items", "SELECT 1 FROM order_total_violations"),
]
DATA_TEST_RESULTS_CTE = MARTS_CTE + _RELATIONSHIPS_CTE + """,
data_test_results AS (
    SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
""" + "\n    UNION ALL\n".join(_TEST_COUNTS) + """
    )
)"""
DATA_TEST_RESULTS = _with(DATA_TEST_RESULTS_CTE, "SELECT * FROM data_test_results")
CHECK_SUITE_SUMMARY = _with(
    DATA_TEST_RESULTS_CTE,
    """SELECT count(*) > 0 AND count(*) FILTER (WHERE status IN ('fail', 'error')) = 0 AS ok,
              coalesce(list_sort(list(test_name) FILTER (WHERE status IN ('fail', 'error'))), []) AS failed_tests
    FROM data_test_results""",
)

_NOT_NULL_COLUMNS = {t: [c.strip() for c in _COLS[t].split(",")] for t in _ALL}
_CONSTRAINTS = []
for _t in _ALL:
    for _c in _NOT_NULL_COLUMNS[_t]:
        _CONSTRAINTS.append(
            f"SELECT '{_t}_{_c}_not_null' AS constraint_name, CAST(count(*) AS BIGINT) AS violations "
            f"FROM live_{_t} WHERE {_c} IS NULL"
        )
for _t, _c in (("users", "email"), ("products", "sku")):
    _CONSTRAINTS.append(
        f"SELECT '{_t}_{_c}_unique', CAST(count(*) AS BIGINT) FROM "
        f"(SELECT {_c} FROM live_{_t} WHERE {_c} IS NOT NULL GROUP BY {_c} HAVING count(*) > 1)"
    )
for _child, _ref, _parent, _pk in (
    ("inventory", "product_id", "products", "product_id"),
    ("orders", "user_id", "users", "user_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
):
    _CONSTRAINTS.append(
        f"SELECT '{_child}_{_ref}_fk', CAST(count(*) AS BIGINT) FROM live_{_child} c "
        f"WHERE c.{_ref} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM live_{_parent} p WHERE p.{_pk} = c.{_ref})"
    )
CHECK_SOURCE_CONSTRAINTS = _with(
    STATE_CTE,
    "SELECT constraint_name, violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    + "\nUNION ALL\n".join(_CONSTRAINTS)
    + ")",
)

_RUN_TS = "TIMESTAMP '2026-04-16 00:05:00'"
LATENCY_CTE = DECODED_CTE + f""",
event_latency AS (
    SELECT table_name, object_name, line_no, ts_ms,
           CAST((epoch_us({_RUN_TS}) - ts_ms * 1000) AS DOUBLE) / 1000000.0 AS latency_seconds
    FROM decoded
    WHERE origin = 'lake' AND ts_ms IS NOT NULL
      AND object_name NOT IN (SELECT object_name FROM ingest_ledger)
)"""
EVENT_LATENCY = _with(LATENCY_CTE, "SELECT * FROM event_latency")
LATENCY_STATS = _with(
    LATENCY_CTE,
    f"""SELECT {_RUN_TS} AS run_ts, table_name, CAST(count(*) AS BIGINT) AS event_count,
           avg(latency_seconds) AS avg_latency_seconds, max(latency_seconds) AS max_latency_seconds,
           list_sort(list(latency_seconds))[least(count(*) - 1, CAST(floor(count(*) * 0.95) AS BIGINT)) + 1]
               AS p95_latency_seconds
    FROM event_latency GROUP BY table_name""",
)
LATENCY_SLA = """
WITH newest AS (SELECT max(run_ts) AS run_ts FROM latency_log),
run AS (SELECT l.* FROM latency_log l JOIN newest n ON l.run_ts = n.run_ts)
SELECT (SELECT run_ts FROM newest) AS run_ts,
       CASE WHEN count(*) FILTER (WHERE max_latency_seconds > 600.0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       coalesce(list_sort(list(table_name) FILTER (WHERE max_latency_seconds > 600.0)), []) AS breached_tables,
       max(max_latency_seconds) AS worst_latency_seconds
FROM run
"""

CDC_CAPTURE_CHANGES_CTE = STATE_CTE + """,
old_orders AS (
    SELECT order_id, user_id, status, total_amount, created_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY __ts_ms DESC NULLS LAST, __seq DESC) AS _rn
        FROM raw_orders WHERE __ts_ms < epoch_ms(TIMESTAMP '2026-04-27 00:00:00'))
    WHERE _rn = 1 AND NOT __deleted
),
order_changes AS (
    SELECT coalesce(n.order_id, o.order_id) AS order_id,
           CASE WHEN o.order_id IS NULL THEN 'c' WHEN n.order_id IS NULL THEN 'd' ELSE 'u' END AS op,
           CASE WHEN o.order_id IS NOT NULL THEN {'order_id': o.order_id, 'user_id': o.user_id, 'status': o.status,
                'total_amount': o.total_amount, 'created_at': o.created_at, 'updated_at': o.updated_at} END AS before,
           CASE WHEN n.order_id IS NOT NULL THEN {'order_id': n.order_id, 'user_id': n.user_id, 'status': n.status,
                'total_amount': n.total_amount, 'created_at': n.created_at, 'updated_at': n.updated_at} END AS after
    FROM old_orders o FULL JOIN live_orders n ON o.order_id = n.order_id
    WHERE o.order_id IS NULL OR n.order_id IS NULL
       OR o.user_id IS DISTINCT FROM n.user_id OR o.status IS DISTINCT FROM n.status
       OR o.total_amount IS DISTINCT FROM n.total_amount OR o.created_at IS DISTINCT FROM n.created_at
       OR o.updated_at IS DISTINCT FROM n.updated_at
)"""
CDC_CAPTURE_CHANGES = _with(CDC_CAPTURE_CHANGES_CTE, "SELECT * FROM order_changes")
APPLY_CHANGE_DIFF = _with(STATE_CTE, "SELECT * FROM live_orders")
ORDER_TOTALS = _with(
    STATE_CTE,
    """SELECT i.order_id, CAST(count(*) AS BIGINT) AS line_count,
              CAST(round(sum(i.quantity * CAST(p.price AS DECIMAL(18,2))), 2) AS DOUBLE) AS total
    FROM stg_order_items i JOIN stg_products p ON p.product_id = i.product_id GROUP BY i.order_id""",
)
INVENTORY_DRAWDOWN = _with(
    STATE_CTE,
    """SELECT s.product_id, s.quantity AS stock_before, CAST(coalesce(d.sold, 0) AS BIGINT) AS units_sold,
              CAST(CASE WHEN s.quantity IS NOT NULL THEN greatest(s.quantity - coalesce(d.sold, 0), 0) END AS BIGINT)
                  AS stock_after
    FROM stg_inventory s
    LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM stg_order_items
               WHERE CAST(created_at AS DATE) = DATE '2026-05-03' GROUP BY product_id) d
      ON d.product_id = s.product_id""",
)
ADVANCE_ORDER_STATUS = _with(
    STATE_CTE,
    """SELECT order_id, status AS status_before,
              CASE status WHEN 'CREATED' THEN 'PAID' WHEN 'PAID' THEN 'SHIPPED' WHEN 'SHIPPED' THEN 'DELIVERED'
                          ELSE status END AS status_after,
              status IN ('CREATED', 'PAID', 'SHIPPED') AND status IS NOT NULL AS advanced
    FROM stg_orders""",
)

STREAM_LANDING = """
SELECT DISTINCT topic, "partition", "offset", regexp_extract(topic, '[^.]*$', 0) AS table_name, decode(value) AS line
FROM cdc_messages
WHERE regexp_matches(topic, '^shop\\..*') AND value IS NOT NULL
"""
STREAM_LANDING = f"SELECT table_name, line FROM ({STREAM_LANDING})"

STREAM_RAW_APPEND = _with(
    DECODED_CTE,
    """SELECT t.table_name, CAST(count(d.table_name) AS BIGINT) AS events_loaded
    FROM (VALUES ('users'), ('products'), ('inventory'), ('orders'), ('order_items')) t(table_name)
    LEFT JOIN decoded d ON d.table_name = t.table_name AND d.origin = 'lake'
    GROUP BY t.table_name""",
)
LAKE_REPLAY = _with(
    DECODED_CTE,
    f"""SELECT t.table_name,
           (SELECT CAST(count(*) AS BIGINT) FROM lake_objects o
            WHERE regexp_extract(o.object_name, '^raw/([^/]+)/', 1) = t.table_name) AS files_loaded,
           (SELECT CAST(count(*) AS BIGINT) FROM decoded d
            WHERE d.table_name = t.table_name AND d.origin = 'lake') AS events_loaded
    FROM (VALUES ('users'), ('products'), ('inventory'), ('orders'), ('order_items')) t(table_name)""",
)
INCREMENTAL_INGEST = "WITH " + DECODED_CTE + """,
pending AS (
    SELECT object_name, regexp_extract(object_name, '^raw/([^/]+)/', 1) AS table_name FROM lake_objects
    WHERE regexp_extract(object_name, '^raw/([^/]+)/', 1) IN """ + _TABLES + """
      AND object_name NOT IN (SELECT object_name FROM ingest_ledger)
),
per_file AS (
    SELECT object_name, count(*) FILTER (WHERE image IS NOT NULL) AS events,
           count(*) FILTER (WHERE image IS NULL) AS rejected
    FROM classified WHERE origin = 'lake' GROUP BY object_name
)
SELECT p.table_name, CAST(count(*) AS BIGINT) AS files_loaded,
       CAST(coalesce(sum(f.events), 0) AS BIGINT) AS events_loaded,
       CAST(coalesce(sum(f.rejected), 0) AS BIGINT) AS lines_rejected
FROM pending p LEFT JOIN per_file f ON f.object_name = p.object_name
GROUP BY p.table_name
"""
STREAM_LATEST_STATE = _with(
    STATE_CTE,
    """SELECT order_id, user_id, status, total_amount, created_at, updated_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY __ts_ms DESC NULLS LAST, "offset" DESC) AS _rn
        FROM (SELECT r.*, d."offset" FROM raw_orders r JOIN decoded d ON d.seq = r.__seq WHERE d.origin = 'broker'))
    WHERE _rn = 1 AND NOT __deleted""",
)

REDELIVERY_STATS = """
WITH per_id AS (
    SELECT topic, "partition", "offset", count(*) AS copies
    FROM cdc_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS messages, CAST(count(*) AS BIGINT) AS distinct_messages,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered
FROM per_id GROUP BY topic, "partition"
"""
LATE_CHANGE_REPORT = _with(
    DECODED_CTE,
    """, arrivals AS (
        SELECT DISTINCT regexp_extract(topic, '[^.]*$', 0) AS table_name, "partition", "offset",
               epoch_us("timestamp") AS arrived_us
        FROM cdc_messages)
    SELECT d.table_name, CAST(make_timestamp(a.arrived_us) AS DATE) AS arrival_date,
           CAST(count(*) AS BIGINT) AS changes,
           CAST(count(*) FILTER (WHERE (a.arrived_us - d.ts_ms * 1000) / 1000000.0 > 600.0) AS BIGINT) AS late_changes,
           max((a.arrived_us - d.ts_ms * 1000) / 1000000.0) AS max_delay_seconds
    FROM decoded d JOIN arrivals a
      ON a.table_name = d.table_name AND a."partition" = d."partition" AND a."offset" = d."offset"
    WHERE d.origin = 'broker' AND d.ts_ms IS NOT NULL
    GROUP BY 1, 2""",
)

ORDER_LIFECYCLE = _with(STATE_CTE, """SELECT s.order_id, s.status, s.created_at,
    c.paid_at, c.shipped_at, c.delivered_at, c.cancelled_at,
    (epoch_us(c.delivered_at) - epoch_us(s.created_at)) / 3600000000.0 AS hours_to_delivery
FROM stg_orders s LEFT JOIN (
    SELECT order_id,
           make_timestamp(1000 * min(__ts_ms) FILTER (status = 'PAID')) AS paid_at,
           make_timestamp(1000 * min(__ts_ms) FILTER (status = 'SHIPPED')) AS shipped_at,
           make_timestamp(1000 * min(__ts_ms) FILTER (status = 'DELIVERED')) AS delivered_at,
           make_timestamp(1000 * min(__ts_ms) FILTER (status = 'CANCELLED')) AS cancelled_at
    FROM raw_orders WHERE NOT __deleted GROUP BY order_id) c USING (order_id)""")

PRODUCT_HISTORY = _with(STATE_CTE, """SELECT product_id, sku, name, category, price,
    make_timestamp(1000 * __ts_ms) AS valid_from, make_timestamp(1000 * until) AS valid_to, until IS NULL AS is_current
FROM (
    SELECT *, lead(__ts_ms) OVER (PARTITION BY product_id ORDER BY __ts_ms NULLS FIRST) AS until
    FROM (
        SELECT *, lag(item) OVER w AS old_item, coalesce(NOT lag(__deleted) OVER w, false) AS running
        FROM (SELECT *, {'s': sku, 'n': name, 'c': category, 'p': price} AS item FROM raw_products
              QUALIFY row_number() OVER (PARTITION BY product_id, __ts_ms ORDER BY __seq DESC) = 1)
        WINDOW w AS (PARTITION BY product_id ORDER BY __ts_ms NULLS FIRST))
    WHERE CASE WHEN __deleted THEN running ELSE NOT running OR item IS DISTINCT FROM old_item END)
WHERE NOT __deleted""")


def _order_image(side: str) -> str:
    return f"""SELECT {_TYPED['orders']}, ts_ms FROM (
        SELECT json_extract(obj, '$.{side}') AS image, CAST(json_extract(obj, '$.ts_ms') AS BIGINT) AS ts_ms
        FROM classified
        WHERE table_name = 'orders' AND image IS NOT NULL AND json_type(obj, '$.{side}') = 'OBJECT')"""


LOST_CHANGES = _with(DECODED_CTE, f"""SELECT b.order_id, b.user_id, b.status, b.total_amount, b.created_at, b.updated_at,
    min(b.ts_ms) AS replaced_ts_ms
FROM ({_order_image('before')}) b
WHERE NOT EXISTS (SELECT 1 FROM ({_order_image('after')}) a
    WHERE a.order_id IS NOT DISTINCT FROM b.order_id AND a.user_id IS NOT DISTINCT FROM b.user_id
      AND a.status IS NOT DISTINCT FROM b.status AND a.total_amount IS NOT DISTINCT FROM b.total_amount
      AND a.created_at IS NOT DISTINCT FROM b.created_at AND a.updated_at IS NOT DISTINCT FROM b.updated_at)
GROUP BY ALL""")

CUSTOMER_COHORTS = _with(STATE_CTE, """SELECT cohort_week, week_number,
    max(count(DISTINCT user_id)) OVER (PARTITION BY cohort_week) AS cohort_size,
    count(DISTINCT user_id) AS active_users, count(*) AS order_count,
    CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
    count(DISTINCT user_id) / max(count(DISTINCT user_id)) OVER (PARTITION BY cohort_week) AS retention
FROM (SELECT *, CAST(date_diff('day', cohort_week, CAST(date_trunc('week', created_at) AS DATE)) // 7 AS INTEGER) AS week_number
      FROM (SELECT *, CAST(date_trunc('week', min(created_at) OVER (PARTITION BY user_id)) AS DATE) AS cohort_week
            FROM stg_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL))
GROUP BY cohort_week, week_number""")

BOUGHT_TOGETHER = _with(STATE_CTE, """SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
    any_value(a.n) AS orders_a, any_value(b.n) AS orders_b,
    count(*) * any_value(a.total)::DOUBLE / (any_value(a.n) * any_value(b.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2""".replace("baskets", """(SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
        (SELECT count(DISTINCT order_id) FROM stg_order_items WHERE product_id IS NOT NULL) AS total
    FROM (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL))"""))

LAKE_BROKER_OVERLAP = _with(DECODED_CTE, """SELECT t.table_name, count(o.text) AS changes,
    CAST(coalesce(sum(lake), 0) AS BIGINT) AS lake_records, CAST(coalesce(sum(broker), 0) AS BIGINT) AS broker_records,
    min(first) AS first_arrival, max(last) AS last_arrival
FROM (SELECT unnest(['users', 'products', 'inventory', 'orders', 'order_items']) AS table_name) t
LEFT JOIN (
    SELECT c.table_name, c.text, count(*) FILTER (origin = 'lake') AS lake, count(*) FILTER (origin = 'broker') AS broker,
           min(m.at) AS first, max(m.at) AS last
    FROM classified c LEFT JOIN (
        SELECT DISTINCT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS at FROM cdc_messages) m
      ON m.topic = 'shop.public.' || c.table_name AND m."partition" = c."partition" AND m."offset" = c."offset"
    WHERE c.image IS NOT NULL GROUP BY 1, 2 HAVING lake > 0 AND broker > 0) o USING (table_name)
GROUP BY 1""")

_SOURCE_COLUMNS = ", ".join(f"('{t}', '{c.strip()}')" for t in _ALL for c in _COLS[t].split(","))
SCHEMA_DRIFT = _with(DECODED_CTE, f"""SELECT table_name, field_name, s.c IS NOT NULL AS in_schema,
    coalesce(n, 0) AS record_count, coalesce(total, 0) - coalesce(n, 0) AS missing_count, coalesce(nulls, 0) AS null_count,
    coalesce(types, []) AS json_types, first_ts_ms, last_ts_ms
FROM (SELECT table_name, field_name, count(*) AS n, count(*) FILTER (kind = 'NULL') AS nulls,
             list_sort(list_distinct(list(CASE WHEN kind IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(kind)
                 WHEN kind = 'VARCHAR' THEN 'string' WHEN kind <> 'NULL' THEN 'number' END))) AS types,
             min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
      FROM (SELECT table_name, ts_ms, field_name, json_type(json_extract(image, '$."' || field_name || '"')) AS kind
            FROM (SELECT table_name, ts_ms, image, unnest(json_keys(image)) AS field_name FROM decoded))
      GROUP BY 1, 2) f
FULL JOIN (SELECT t AS table_name, c AS field_name, c FROM (VALUES {_SOURCE_COLUMNS}) v(t, c)) s USING (table_name, field_name)
LEFT JOIN (SELECT table_name, count(*) AS total FROM decoded GROUP BY 1) USING (table_name)""")

LATENCY_INCIDENTS = """
WITH runs AS (
    SELECT *, lead(run_ts) OVER (ORDER BY run_ts) AS next_run, count(*) FILTER (NOT breach) OVER (ORDER BY run_ts) AS series
    FROM (SELECT run_ts, bool_or(max_latency_seconds > 600) AS breach FROM latency_log GROUP BY run_ts)
)
SELECT min(run_ts) AS started_at,
       CASE WHEN bool_or(next_run IS NULL) THEN NULL ELSE max(next_run) END AS cleared_at,
       count(DISTINCT run_ts) AS run_count, list_sort(list(DISTINCT table_name)) AS breached_tables,
       max(max_latency_seconds) AS worst_latency_seconds, count(DISTINCT run_ts) > 1 AS lasting
FROM runs JOIN latency_log USING (run_ts)
WHERE breach AND max_latency_seconds > 600
GROUP BY series"""

LAKE_COMPACTION = _with(DECODED_CTE, """SELECT table_name, try_cast(regexp_extract(o.object_name, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS dt,
       o.object_name IN (SELECT object_name FROM ingest_ledger) AS loaded,
       count(DISTINCT o.object_name) AS files_merged,
       CAST(count(*) FILTER (text <> '') AS BIGINT) AS line_count,
       CAST(sum(strlen(text)) AS BIGINT) AS text_bytes
FROM lake_lines o GROUP BY ALL HAVING line_count > 0""")

LAND_AND_LOAD = _with(DECODED_CTE, f"""SELECT table_name, coalesce(lines_landed, 0) AS lines_landed,
       coalesce(events_loaded, 0) AS events_loaded, coalesce(lines_rejected, 0) AS lines_rejected
FROM (SELECT unnest{_TABLES.replace("(", "([").replace(")", "])")} AS table_name)
FULL JOIN (SELECT string_split(topic, '.')[-1] AS table_name, count(*) AS lines_landed
           FROM (SELECT DISTINCT topic, "partition", "offset" FROM cdc_messages WHERE topic LIKE 'shop.%' AND value IS NOT NULL)
           GROUP BY 1) USING (table_name)
LEFT JOIN (SELECT table_name, count(image) AS events_loaded, count(*) - count(image) AS lines_rejected
           FROM classified GROUP BY 1) USING (table_name)""")


def _marts_of(files: str, mart: str) -> str:
    """A mart over the lake files that `files` selects, without broker messages."""
    steps = MARTS_CTE.replace("FROM lake_objects", "FROM chosen_files").replace("FROM cdc_messages", "FROM no_messages")
    return f"""(WITH chosen_files AS (SELECT * FROM lake_objects WHERE {files}),
    no_messages AS (SELECT * FROM cdc_messages WHERE false), {steps} SELECT * FROM {mart})"""


def _mart_change(mart: str, key: str, amount: str) -> str:
    old, new = (_marts_of(files, mart) for files in ("object_name IN (SELECT object_name FROM ingest_ledger)", "true"))
    total = f"CAST(coalesce(sum(CAST({{}}.m.{amount} AS DECIMAL(18,2))), 0) AS DOUBLE)"
    return f"""SELECT '{mart}' AS mart_name, count(o.m) AS rows_before, count(n.m) AS rows_after,
       count(*) FILTER (o.m IS NULL) AS rows_added, count(*) FILTER (n.m IS NULL) AS rows_removed,
       count(*) FILTER (o.m IS NOT NULL AND n.m IS NOT NULL AND o.m IS DISTINCT FROM n.m) AS rows_changed,
       {total.format("o")} AS revenue_before, {total.format("n")} AS revenue_after
FROM (SELECT m FROM {old} m) o FULL JOIN (SELECT m FROM {new} m) n ON o.m.{key} IS NOT DISTINCT FROM n.m.{key}"""


MART_REFRESH = "\nUNION ALL\n".join([
    _mart_change("fct_daily_sales", "order_date", "revenue"),
    _mart_change("fct_product_sales", "product_id", "revenue"),
    _mart_change("mart_user_purchase_summary", "user_id", "lifetime_value"),
])
