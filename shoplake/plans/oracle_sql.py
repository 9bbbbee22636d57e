"""DuckDB SQL stating what the jobs return, written independently of the Spark code.

Every statement runs over the raw export tables registered as views under
their own names.  Shared steps (current documents, validation, first per
key, facts, marts) are common table expressions in :data:`PREAMBLE`; DuckDB
inlines the ones a statement uses.  Times are converted to UTC wall-clock
timestamps first.  Rounding stays in integers: a mean rounded half away from
zero is ``sign(S) * ((2|S| + n) // (2n))``, because DuckDB's ``avg`` and ``/``
go through doubles.
"""

from __future__ import annotations

from shoplake.tables import ALL_STAGING, StagingSpec


def _utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


TIME_FIELDS = {"start_time", "end_time", "timestamp", "created_at", "updated_at", "submitted_at", "last_updated", "exported_at"}


def _field(c: str) -> str:
    q = f'"{c}"'
    return f"{_utc(q)} AS {q}" if c in TIME_FIELDS else q


def _bad(spec: StagingSpec) -> str:
    parts = [f'"{c}" IS NULL' for c in spec.not_null]
    parts += [f'coalesce(length(rtrim("{c}")) > {n}, false)' for c, n in spec.max_length.items()]
    parts += [f'coalesce("{c}" NOT BETWEEN {lo} AND {hi}, false)' for c, (lo, hi) in spec.ranges.items()]
    return " OR ".join(parts)


def _reasons(spec: StagingSpec) -> str:
    items = [f"CASE WHEN \"{c}\" IS NULL THEN 'not_null:{c}' END" for c in spec.not_null]
    items += [f"CASE WHEN coalesce(length(rtrim(\"{c}\")) > {n}, false) THEN 'max_length:{c}' END" for c, n in spec.max_length.items()]
    items += [f"CASE WHEN coalesce(\"{c}\" NOT BETWEEN {lo} AND {hi}, false) THEN 'range:{c}' END" for c, (lo, hi) in spec.ranges.items()]
    return f"list_sort(list_distinct(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)))"


def _cut(c: str, spec: StagingSpec) -> str:
    if c in spec.max_length:
        n = spec.max_length[c]
        return f'CASE WHEN length("{c}") > {n} THEN substr("{c}", 1, {n}) ELSE "{c}" END AS "{c}"'
    return f'"{c}"'


def _staging_ctes(spec: StagingSpec, tag: str) -> str:
    fields = ", ".join(_field(c) for c in ("_id", *spec.fields, "exported_at"))
    cut = ", ".join(_cut(c, spec) for c in spec.fields)
    key = ", ".join(f'"{k}"' for k in spec.key)
    return f"""
cur_{tag} AS (
  SELECT {fields} FROM {spec.source}
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at DESC) = 1),
chk_{tag} AS (SELECT *, ({_bad(spec)}) AS bad, {_reasons(spec)} AS reasons FROM cur_{tag}),
val_{tag} AS (SELECT _id, exported_at, {cut} FROM chk_{tag} WHERE NOT bad),
rank_{tag} AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _id) AS rn,
               count(*) OVER (PARTITION BY {key}) AS key_docs FROM val_{tag}),
stg_{tag} AS (SELECT * EXCLUDE (rn, key_docs, _id, exported_at) FROM rank_{tag} WHERE rn = 1)"""


TAGS = {"user_sessions": "s", "event_logs": "e", "support_tickets": "t", "moderation_queue": "r", "user_recommendations": "m"}


def _round_div(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero (integers, ``den > 0``)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _dec(units: str, scale: int, typ: str) -> str:
    """Integer units of ``10**-scale`` as a decimal of type ``typ`` (exact)."""
    unit = "0." + "0" * (scale - 1) + "1"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL({scale + 1},{scale})) AS {typ})"


def _ratio(num: str, den: str, scale: int, typ: str) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, NULL if ``den`` = 0."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    return f"CASE WHEN ({den}) > 0 THEN {_dec(_round_div(n, f'CAST({den} AS HUGEINT)'), scale, typ)} END"


_US = "(epoch_us(end_time) - epoch_us(start_time))"
_TICKET_US = "(epoch_us(updated_at) - epoch_us(created_at))"

PREAMBLE = "WITH" + ",".join(_staging_ctes(s, TAGS[s.source]) for s in ALL_STAGING) + f""",
fact_s AS (
  SELECT session_id, user_id, start_time, end_time,
         CAST(sign({_US}) * ((abs({_US}) + 500000) // 1000000) AS INTEGER) AS duration_seconds,
         device, CAST(len(pages_visited) AS INTEGER) AS pages_count, CAST(len(actions) AS INTEGER) AS actions_count,
         strftime(start_time, '%Y') || '_q' || CAST(quarter(start_time) AS VARCHAR) AS period_quarter
  FROM stg_s WHERE pages_visited IS NOT NULL AND actions IS NOT NULL),
fact_e AS (SELECT event_id, "timestamp", event_type, details,
                  strftime("timestamp", '%Y') || '_q' || CAST(quarter("timestamp") AS VARCHAR) AS period_quarter FROM stg_e),
fact_t AS (
  SELECT ticket_id, user_id, status, issue_type, created_at, updated_at,
         sign({_TICKET_US}) * ((abs({_TICKET_US}) + 18000000) // 36000000) AS hundredths,
         CAST(len(messages) AS INTEGER) AS messages_count
  FROM stg_t WHERE messages IS NOT NULL),
fact_r AS (SELECT review_id, user_id, product_id, review_text, rating, moderation_status, submitted_at
           FROM stg_r WHERE rating IS NOT NULL),
mart_e AS (
  SELECT user_id, CAST(start_time AS DATE) AS period_start, CAST(start_time AS DATE) AS period_end,
         CAST(count(*) AS INTEGER) AS total_sessions, CAST(sum(duration_seconds) AS BIGINT) AS total_duration_seconds,
         {_round_div('CAST(sum(duration_seconds) AS HUGEINT) * 100', 'count(*)')} AS avg_units,
         CAST(sum(pages_count) AS INTEGER) AS unique_pages_visited, CAST(sum(actions_count) AS INTEGER) AS total_actions,
         max(end_time) AS last_activity
  FROM fact_s GROUP BY user_id, CAST(start_time AS DATE)),
mart_t AS (
  SELECT CAST(created_at AS DATE) AS period_start, CAST(created_at AS DATE) AS period_end, issue_type,
         CAST(count(*) AS INTEGER) AS total_tickets,
         CAST(count(*) FILTER (WHERE status IN ('resolved', 'closed')) AS INTEGER) AS resolved_tickets,
         {_dec(_round_div('CAST(sum(hundredths) AS HUGEINT)', 'count(*)'), 2, 'DECIMAL(10,2)')} AS avg_resolution_time_h,
         {_dec('max(hundredths)', 2, 'DECIMAL(10,2)')} AS max_resolution_time_h
  FROM fact_t GROUP BY CAST(created_at AS DATE), issue_type)
"""

_HOURS = _dec("hundredths", 2, "DECIMAL(8,2)")

FACT_SESSIONS_SQL = PREAMBLE + """
SELECT session_id, user_id, start_time, end_time, duration_seconds, device, pages_count, actions_count FROM fact_s"""

FACT_EVENTS_SQL = PREAMBLE + 'SELECT event_id, "timestamp", event_type, details FROM fact_e'

FACT_TICKETS_SQL = PREAMBLE + f"""
SELECT ticket_id, user_id, status, issue_type, created_at, updated_at, {_HOURS} AS resolution_time_hours, messages_count
FROM fact_t"""

FACT_REVIEWS_SQL = PREAMBLE + "SELECT * FROM fact_r"

STG_USER_SESSIONS_SQL = PREAMBLE + "SELECT * FROM stg_s"
STG_EVENT_LOGS_SQL = PREAMBLE + "SELECT * FROM stg_e"
STG_SUPPORT_TICKETS_SQL = PREAMBLE + "SELECT * FROM stg_t"
STG_MODERATION_QUEUE_SQL = PREAMBLE + "SELECT * FROM stg_r"

DIM_USERS_SQL = PREAMBLE + """
SELECT user_id, min(start_time) AS first_seen, max(end_time) AS last_seen,
       CAST(count(*) AS INTEGER) AS total_sessions, CAST(sum(actions_count) AS INTEGER) AS total_actions
FROM fact_s GROUP BY user_id"""

DIM_PRODUCTS_SQL = PREAMBLE + f"""
SELECT product_id, min(submitted_at) AS first_mentioned, CAST(count(*) AS INTEGER) AS review_count,
       {_ratio('sum(rating)', 'count(rating)', 2, 'DECIMAL(3,2)')} AS avg_rating
FROM fact_r GROUP BY product_id"""

TOP_USERS_BY_TIME_SQL = PREAMBLE + f"""
SELECT user_id, total_sessions,
       CAST(sign(total_duration_seconds) * (abs(total_duration_seconds) // 60) AS BIGINT) AS total_minutes,
       {_dec(_round_div('CAST(avg_units AS HUGEINT) * 10000', '60'), 6, 'DECIMAL(18,6)')} AS avg_session_minutes,
       total_actions
FROM mart_e ORDER BY total_duration_seconds DESC NULLS FIRST, user_id, period_start LIMIT 10"""

SUPPORT_RESOLUTION_RATE_SQL = PREAMBLE + f"""
SELECT period_start, issue_type, total_tickets, resolved_tickets,
       {_ratio('resolved_tickets * 100', 'total_tickets', 2, 'DECIMAL(8,2)')} AS resolution_rate_pct,
       avg_resolution_time_h
FROM mart_t ORDER BY total_tickets DESC NULLS FIRST, period_start, issue_type"""

SESSIONS_BY_WEEKDAY_SQL = PREAMBLE + f"""
, days AS (
  SELECT CAST(start_time AS DATE) AS d, duration_seconds FROM fact_s
  WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2029-12-31')
SELECT rpad(dayname(d), 9, ' ') AS day_name, count(*) AS total_sessions,
       {_ratio('sum(duration_seconds)', 'count(*) * 60', 6, 'DECIMAL(18,6)')} AS avg_duration_minutes
FROM days GROUP BY dayofweek(d), dayname(d) ORDER BY dayofweek(d)"""

SOURCE_COUNTS_SQL = """
WITH per AS (
  SELECT 'user_sessions' AS collection, count(*) AS rows, count(DISTINCT _id) AS documents FROM user_sessions
  UNION ALL SELECT 'event_logs', count(*), count(DISTINCT _id) FROM event_logs
  UNION ALL SELECT 'support_tickets', count(*), count(DISTINCT _id) FROM support_tickets
  UNION ALL SELECT 'moderation_queue', count(*), count(DISTINCT _id) FROM moderation_queue
  UNION ALL SELECT 'user_recommendations', count(*), count(DISTINCT _id) FROM user_recommendations)
SELECT collection, rows, documents FROM per
UNION ALL SELECT 'total', CAST(sum(rows) AS BIGINT), CAST(sum(documents) AS BIGINT) FROM per"""

POPULAR_PAGES_ACTIONS_SQL = PREAMBLE + """
, items AS (
  SELECT session_id, 'page' AS kind, unnest(pages_visited) AS item FROM stg_s
  UNION ALL SELECT session_id, 'action', unnest(actions) FROM stg_s)
SELECT kind, item, count(*) AS occurrences, count(DISTINCT session_id) AS sessions
FROM items WHERE item IS NOT NULL GROUP BY kind, item"""

TICKET_STATUS_BREAKDOWN_SQL = PREAMBLE + "SELECT issue_type, status, count(*) AS tickets FROM stg_t GROUP BY ALL"

TIME_BOUNDS_VIOLATIONS_SQL = PREAMBLE + """
SELECT 'stg_user_sessions' AS table_name, session_id AS record_id, start_time AS event_time FROM stg_s
WHERE start_time < TIMESTAMP '2024-01-01' OR start_time >= TIMESTAMP '2027-01-01'
UNION ALL
SELECT 'stg_event_logs', event_id, "timestamp" FROM stg_e
WHERE "timestamp" < TIMESTAMP '2024-01-01' OR "timestamp" >= TIMESTAMP '2027-01-01'"""

QUARTERLY_PARTITION_COUNTS_SQL = PREAMBLE + """
SELECT 'fact_sessions' AS table_name, period_quarter, count(*) AS row_count FROM fact_s GROUP BY period_quarter
UNION ALL SELECT 'fact_events', period_quarter, count(*) FROM fact_e GROUP BY period_quarter"""

EVENT_TYPE_HOURLY_COUNTS_SQL = PREAMBLE + """
SELECT date_trunc('hour', "timestamp") AS hour_start, event_type, count(*) AS events FROM stg_e GROUP BY ALL"""

_PRODUCT_FROM_PATH = "CAST(NULLIF(regexp_extract(details, '^/products/([0-9]+)', 1), '') AS BIGINT)"

PRODUCT_PAGE_VIEWS_SQL = PREAMBLE + f"""
, ev AS (SELECT {_PRODUCT_FROM_PATH} AS product_number, CAST("timestamp" AS DATE) AS day, event_type FROM stg_e)
SELECT product_number, day, count(*) AS events, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'click') AS clicks
FROM ev WHERE product_number IS NOT NULL GROUP BY product_number, day"""


def _lateness(table: str, col: str) -> str:
    d = 86400000000
    late = f'(epoch_us(exported_at) - epoch_us("{col}"))'
    return f"""SELECT '{table}' AS table_name, CASE WHEN "{col}" IS NULL THEN 'unknown' WHEN {late} < 0 THEN 'ahead'
  WHEN {late} < {d} THEN 'under_1_day' WHEN {late} < {7 * d} THEN '1_to_7_days'
  WHEN {late} < {30 * d} THEN '7_to_30_days' ELSE 'over_30_days' END AS bucket FROM {table}"""


LATE_ARRIVAL_REPORT_SQL = (
    "WITH b AS ("
    + " UNION ALL ".join(_lateness(s.source, s.business_time) for s in ALL_STAGING)
    + ") SELECT table_name, bucket, count(*) AS rows FROM b GROUP BY ALL"
)

EXPORT_BATCH_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{s.source}' AS table_name, {_utc('exported_at')} AS exported_at, count(*) AS rows,
       count(DISTINCT _id) AS documents,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.source} x WHERE x.exported_at = t.exported_at)) AS repeated_rows
FROM {s.source} t GROUP BY t.exported_at"""
    for s in ALL_STAGING
)

SESSION_DURATION_HISTOGRAM_SQL = PREAMBLE + """
, b AS (SELECT user_id, CASE WHEN duration_seconds < 0 THEN 'negative' WHEN duration_seconds < 60 THEN '0_to_59'
  WHEN duration_seconds < 300 THEN '60_to_299' WHEN duration_seconds < 900 THEN '300_to_899'
  WHEN duration_seconds < 3600 THEN '900_to_3599' WHEN duration_seconds < 86400 THEN '3600_to_86399'
  ELSE 'day_or_more' END AS bucket FROM fact_s)
SELECT bucket, count(*) AS sessions, count(DISTINCT user_id) AS users FROM b GROUP BY bucket"""

DEVICE_MIX_DAILY_SQL = PREAMBLE + """
SELECT CAST(start_time AS DATE) AS day, device, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(duration_seconds) AS BIGINT) AS total_duration_seconds
FROM fact_s GROUP BY CAST(start_time AS DATE), device"""

CONVERSION_FUNNEL_DAILY_SQL = PREAMBLE + """
, f AS (SELECT CAST(start_time AS DATE) AS day,
  coalesce(list_contains(actions, 'view_product'), false) AS v,
  coalesce(list_contains(actions, 'add_to_cart'), false) AS c,
  coalesce(list_contains(actions, 'checkout'), false) AS k,
  coalesce(list_position(actions, 'view_product') IS NOT NULL AND
    len(actions) - list_position(list_reverse(actions), 'checkout') + 1 > list_position(actions, 'view_product'), false) AS vk
  FROM stg_s)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewed, count(*) FILTER (WHERE c) AS carted,
       count(*) FILTER (WHERE k) AS checked_out, count(*) FILTER (WHERE vk) AS viewed_then_checked_out
FROM f GROUP BY day"""

USER_RETURN_GAPS_SQL = PREAMBLE + """
, g AS (SELECT session_id, start_time, user_id,
  lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time, session_id) AS previous_start FROM fact_s)
SELECT session_id, start_time, user_id, previous_start,
  CAST(sign(epoch_us(start_time) - epoch_us(previous_start)) *
       ((abs(epoch_us(start_time) - epoch_us(previous_start)) + 500000) // 1000000) AS BIGINT) AS gap_seconds
FROM g"""

WEEKLY_COHORT_RETENTION_SQL = PREAMBLE + """
, uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM fact_s),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) // 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(sz.cohort_size) AS cohort_size
FROM uw JOIN c USING (user_id) JOIN sz USING (cohort_week) GROUP BY c.cohort_week, uw.week - c.cohort_week"""

TICKET_STATUS_TRANSITIONS_SQL = """
WITH st AS (SELECT DISTINCT _id, exported_at, status FROM support_tickets),
p AS (SELECT _id, lag(status) OVER w AS from_status, status AS to_status, lag(exported_at) OVER w AS prev
      FROM st WINDOW w AS (PARTITION BY _id ORDER BY exported_at))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT _id) AS documents
FROM p WHERE prev IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""


def _as_of(table: str, select: str) -> str:
    return f"""
WITH e AS (SELECT DISTINCT exported_at FROM {table}),
st AS (SELECT e.exported_at AS as_of, d.* FROM e JOIN {table} d ON d.exported_at <= e.exported_at
       QUALIFY row_number() OVER (PARTITION BY e.exported_at, d._id ORDER BY d.exported_at DESC) = 1)
SELECT {_utc('as_of')} AS exported_at, {select} FROM st GROUP BY as_of"""


TICKET_BACKLOG_DAILY_SQL = _as_of(
    "support_tickets",
    "count(*) FILTER (WHERE status IN ('open', 'in_progress', 'reopened')) AS open_documents, count(*) AS total_documents",
)

MODERATION_BACKLOG_DAILY_SQL = _as_of(
    "moderation_queue",
    "count(*) FILTER (WHERE moderation_status = 'pending') AS pending, "
    "count(*) FILTER (WHERE moderation_status IN ('approved', 'rejected')) AS decided, "
    "count(*) FILTER (WHERE moderation_status IS NULL OR moderation_status NOT IN ('pending', 'approved', 'rejected')) AS other",
)

SLA_BREACH_TICKETS_SQL = PREAMBLE + f"""
SELECT ticket_id, issue_type, created_at, {_HOURS} AS resolution_time_hours,
       CAST({_HOURS} - 48.00 AS DECIMAL(9,2)) AS hours_over
FROM fact_t WHERE status IN ('resolved', 'closed') AND hundredths > 4800"""

USER_MONTHLY_DURATION_RANK_SQL = PREAMBLE + """
, t AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id,
               CAST(sum(duration_seconds) AS BIGINT) AS total_duration_seconds FROM fact_s GROUP BY ALL)
SELECT month, user_id, total_duration_seconds, CAST(rank() OVER (PARTITION BY month ORDER BY total_duration_seconds DESC) AS INTEGER) AS rank
FROM t QUALIFY rank <= 3"""

PRODUCT_RATING_TRENDS_SQL = PREAMBLE + f"""
, m AS (SELECT product_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month, count(*) AS reviews,
               sum(rating) AS s FROM fact_r GROUP BY ALL),
c AS (SELECT *, sum(reviews) OVER w AS cr, sum(s) OVER w AS cs FROM m
      WINDOW w AS (PARTITION BY product_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT product_id, month, reviews, {_ratio('s', 'reviews', 2, 'DECIMAL(3,2)')} AS avg_rating,
       CAST(cr AS BIGINT) AS cumulative_reviews, {_ratio('cs', 'cr', 2, 'DECIMAL(3,2)')} AS cumulative_avg_rating
FROM c"""

REVIEW_FLAG_SUMMARY_SQL = PREAMBLE + """
, f AS (SELECT review_id, moderation_status,
  CASE WHEN coalesce(len(list_filter(flags, lambda x: x IS NOT NULL)), 0) = 0 THEN [NULL::VARCHAR] ELSE list_distinct(list_filter(flags, lambda x: x IS NOT NULL)) END AS fl
  FROM stg_r)
SELECT flag, moderation_status, count(*) AS reviews FROM (SELECT unnest(fl) AS flag, moderation_status FROM f)
GROUP BY ALL"""

_LATEST_LISTS = """
, latest AS (SELECT * FROM stg_m QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC) = 1)"""

RECOMMENDED_PRODUCT_COUNTS_SQL = PREAMBLE + _LATEST_LISTS + """
, items AS (SELECT user_id, unnest(recommended_products) AS product_id FROM latest)
SELECT product_id, count(DISTINCT user_id) AS users, count(*) AS occurrences
FROM items WHERE product_id IS NOT NULL GROUP BY product_id"""

RECOMMENDATION_HIT_RATE_SQL = PREAMBLE + _LATEST_LISTS + f"""
, items AS (SELECT DISTINCT user_id, last_updated, unnest(recommended_products) AS product_id FROM latest
            WHERE len(recommended_products) > 0),
h AS (SELECT i.user_id, i.last_updated, i.product_id,
             bool_or(r.submitted_at > i.last_updated) AS hit
      FROM items i LEFT JOIN fact_r r ON r.user_id = i.user_id AND r.product_id = i.product_id
      WHERE i.product_id IS NOT NULL GROUP BY ALL),
per AS (SELECT user_id, last_updated, count(*) AS recommended, count(*) FILTER (WHERE hit) AS hits FROM h GROUP BY ALL)
SELECT user_id, last_updated, recommended, hits, {_ratio('hits', 'recommended', 4, 'DECIMAL(5,4)')} AS hit_rate FROM per"""

USER_360_PROFILE_SQL = PREAMBLE + f"""
, s AS (SELECT user_id, count(*) AS c, sum(duration_seconds) AS d FROM fact_s GROUP BY user_id),
t AS (SELECT user_id, count(*) AS c, count(*) FILTER (WHERE status IN ('open', 'in_progress', 'reopened')) AS o
      FROM stg_t GROUP BY user_id),
r AS (SELECT user_id, count(*) AS c, sum(rating) AS rs FROM fact_r GROUP BY user_id),
m AS (SELECT user_id, max(last_updated) AS l FROM stg_m GROUP BY user_id),
u AS (SELECT user_id FROM s UNION SELECT user_id FROM t UNION SELECT user_id FROM r UNION SELECT user_id FROM m)
SELECT u.user_id, CAST(coalesce(s.c, 0) AS BIGINT) AS sessions, CAST(coalesce(s.d, 0) AS BIGINT) AS total_duration_seconds,
       CAST(coalesce(t.c, 0) AS BIGINT) AS tickets, CAST(coalesce(t.o, 0) AS BIGINT) AS open_tickets,
       CAST(coalesce(r.c, 0) AS BIGINT) AS reviews, {_ratio('r.rs', 'coalesce(r.c, 0)', 2, 'DECIMAL(3,2)')} AS avg_rating,
       m.l AS latest_recommendation_at
FROM u LEFT JOIN s USING (user_id) LEFT JOIN t USING (user_id) LEFT JOIN r USING (user_id) LEFT JOIN m USING (user_id)"""

_PRODUCT_FROM_ID = "CAST(NULLIF(regexp_extract({c}, '^prod_([0-9]+)$', 1), '') AS BIGINT)"

PRODUCT_ACTIVITY_SUMMARY_SQL = PREAMBLE + f"""
, ev AS (SELECT {_PRODUCT_FROM_PATH} AS p, count(*) AS e, count(*) FILTER (WHERE event_type = 'view') AS v
         FROM stg_e GROUP BY 1),
rv AS (SELECT {_PRODUCT_FROM_ID.format(c='product_id')} AS p, count(*) AS r, sum(rating) AS s FROM fact_r GROUP BY 1),
rc AS (SELECT {_PRODUCT_FROM_ID.format(c='x')} AS p, count(*) AS n
       FROM (SELECT unnest(recommended_products) AS x FROM stg_m) GROUP BY 1),
u AS (SELECT p FROM ev UNION SELECT p FROM rv UNION SELECT p FROM rc)
SELECT u.p AS product_number, CAST(coalesce(ev.e, 0) AS BIGINT) AS page_events, CAST(coalesce(ev.v, 0) AS BIGINT) AS views,
       CAST(coalesce(rv.r, 0) AS BIGINT) AS reviews, {_ratio('rv.s', 'coalesce(rv.r, 0)', 2, 'DECIMAL(3,2)')} AS avg_rating,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS recommended
FROM u LEFT JOIN ev USING (p) LEFT JOIN rv USING (p) LEFT JOIN rc USING (p) WHERE u.p IS NOT NULL"""

ENGAGEMENT_ROLLUP_PERIODS_SQL = PREAMBLE + """
SELECT year(period_start) AS year, quarter(period_start) AS quarter, month(period_start) AS month,
       CAST(sum(total_sessions) AS BIGINT) AS sessions, CAST(sum(total_duration_seconds) AS BIGINT) AS duration_seconds,
       count(*) AS user_days, count(DISTINCT user_id) AS users
FROM mart_e GROUP BY ROLLUP (year(period_start), quarter(period_start), month(period_start))"""

OVERLAPPING_USER_SESSIONS_SQL = PREAMBLE + """
, s AS (SELECT row_number() OVER () AS k, user_id, start_time, end_time FROM fact_s WHERE end_time > start_time),
p AS (SELECT a.user_id, a.k AS ka, b.k AS kb FROM s a JOIN s b
      ON a.user_id = b.user_id AND a.k < b.k AND a.start_time < b.end_time AND b.start_time < a.end_time),
inv AS (SELECT user_id, ka AS k FROM p UNION SELECT user_id, kb FROM p)
SELECT user_id, (SELECT count(*) FROM p WHERE p.user_id = i.user_id) AS overlapping_pairs, count(*) AS sessions_involved
FROM inv i GROUP BY user_id"""

CONCURRENT_SESSIONS_HOURLY_SQL = PREAMBLE + """
, h AS (SELECT user_id, start_time, unnest(generate_series(date_trunc('hour', start_time),
               date_trunc('hour', end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
        FROM fact_s WHERE end_time > start_time)
SELECT hour_start, count(*) AS active_sessions, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE date_trunc('hour', start_time) = hour_start) AS started
FROM h GROUP BY hour_start"""

_MSG_TIME = """CASE
  WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|\\+00:00)?')
    THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S')
         + to_microseconds(CAST(rpad(coalesce(NULLIF(regexp_extract({t}, '\\.(\\d+)', 1), ''), '0'), 6, '0')[1:6] AS BIGINT))
  WHEN regexp_full_match({t}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}') THEN try_strptime({t}, '%d.%m.%Y %H:%M')
END"""

TICKET_MESSAGES_FLAT_SQL = PREAMBLE + f"""
, m AS (SELECT ticket_id, unnest(range(len(messages))) AS position, messages FROM stg_t WHERE messages IS NOT NULL)
SELECT ticket_id, CAST(position AS INTEGER) AS position, messages[position + 1].sender AS sender,
       messages[position + 1].message AS message, {_MSG_TIME.format(t='messages[position + 1]."timestamp"')} AS sent_at
FROM m"""

TICKET_FIRST_RESPONSE_TIME_SQL = PREAMBLE + f"""
, m AS (SELECT ticket_id, issue_type, created_at, unnest(messages) AS msg FROM stg_t),
r AS (SELECT ticket_id, issue_type, created_at, {_MSG_TIME.format(t='msg."timestamp"')} AS t FROM m WHERE msg.sender = 'support'),
f AS (SELECT ticket_id, issue_type, created_at, min(t) AS first_response_at FROM r WHERE t IS NOT NULL GROUP BY ALL)
SELECT ticket_id, issue_type, first_response_at,
  CAST(sign(epoch_us(first_response_at) - epoch_us(created_at)) *
       ((abs(epoch_us(first_response_at) - epoch_us(created_at)) + 500000) // 1000000) AS BIGINT) AS response_seconds
FROM f"""

MODERATION_DECISION_LATENCY_SQL = f"""
WITH d AS (SELECT _id, moderation_status, epoch_us(exported_at) - epoch_us(submitted_at) AS us FROM moderation_queue
           WHERE moderation_status IS NOT NULL AND moderation_status <> 'pending'
           QUALIFY row_number() OVER (PARTITION BY _id ORDER BY exported_at) = 1)
SELECT moderation_status, count(*) AS documents,
       {_dec(_round_div('CAST(sum(us) AS HUGEINT)', 'count(*) * 36000000'), 2, 'DECIMAL(12,2)')} AS avg_hours,
       {_dec(_round_div('CAST(max(us) AS HUGEINT)', '36000000'), 2, 'DECIMAL(12,2)')} AS max_hours
FROM d WHERE us IS NOT NULL GROUP BY moderation_status"""


def _quarantine(spec: StagingSpec) -> str:
    t = TAGS[spec.source]
    return f"SELECT '{spec.source}' AS table_name, _id, exported_at, reasons FROM chk_{t} WHERE bad"


QUARANTINE_BAD_ROWS_SQL = PREAMBLE + " UNION ALL ".join(_quarantine(s) for s in ALL_STAGING)


def _violations(spec: StagingSpec) -> str:
    t = TAGS[spec.source]
    key = ",".join(spec.key)
    keys = ", ".join(f'"{k}"' for k in spec.key)
    return f"""SELECT '{spec.source}' AS table_name, split_part(r, ':', 1) AS rule, split_part(r, ':', 2) AS column_name,
       count(*) AS violations FROM (SELECT unnest(reasons) AS r FROM chk_{t}) GROUP BY ALL
UNION ALL
SELECT '{spec.source}', 'duplicate_key', '{key}', count(*) FROM (SELECT {keys} FROM val_{t} GROUP BY ALL HAVING count(*) > 1)
HAVING count(*) > 0"""


VALIDATION_REPORT_SQL = PREAMBLE + " UNION ALL ".join(f"SELECT * FROM ({_violations(s)})" for s in ALL_STAGING)


def _dups(spec: StagingSpec) -> str:
    t = TAGS[spec.source]
    k = spec.key[0]
    fields = ", ".join(f'"{c}"' for c in spec.fields)
    return f"""SELECT '{spec.source}' AS table_name, "{k}" AS key_value, count(*) AS documents, min(_id) AS kept_id,
       count(DISTINCT to_json(struct_pack({", ".join(f'"{c}" := "{c}"' for c in spec.fields)}))) = 1 AS identical
FROM val_{t} GROUP BY "{k}" HAVING count(*) > 1"""


DUPLICATE_KEY_REPORT_SQL = PREAMBLE + " UNION ALL ".join(_dups(s) for s in ALL_STAGING[:4])

_ENTITY = {"user_sessions": ("sessions", "fact_s"), "event_logs": ("events", "fact_e"),
           "support_tickets": ("tickets", "fact_t"), "moderation_queue": ("reviews", "fact_r")}


def _reconcile(spec: StagingSpec) -> str:
    t = TAGS[spec.source]
    entity, fact = _ENTITY[spec.source]
    docs = f"(SELECT count(*) FROM chk_{t})"
    rej = f"(SELECT count(*) FROM chk_{t} WHERE bad)"
    ded = f"(SELECT count(*) FROM rank_{t} WHERE rn > 1)"
    stg = f"(SELECT count(*) FROM stg_{t})"
    facts = f"(SELECT count(*) FROM {fact})"
    return f"""SELECT '{entity}' AS entity, {docs} AS documents, {rej} AS rejected, {ded} AS deduplicated, {stg} AS staged,
       {stg} - {facts} AS fact_rejected, {facts} AS facts,
       {docs} = {rej} + {ded} + {stg} AS balanced"""


RECONCILE_COUNTS_SQL = PREAMBLE + " UNION ALL ".join(_reconcile(s) for s in ALL_STAGING[:4])

_STG_TABLES = [("stg_user_sessions", "stg_s"), ("stg_event_logs", "stg_e"), ("stg_support_tickets", "stg_t"), ("stg_moderation_queue", "stg_r")]
_FACT_TABLES = [("fact_sessions", "fact_s"), ("fact_events", "fact_e"), ("fact_tickets", "fact_t"), ("fact_reviews", "fact_r")]

LAYER_COUNTS_SQL = PREAMBLE + " UNION ALL ".join(
    [f"SELECT 'staging' AS layer, '{n}' AS table_name, count(*) AS row_count FROM {c}" for n, c in _STG_TABLES]
    + [f"SELECT 'fact', '{n}', count(*) FROM {c}" for n, c in _FACT_TABLES]
    + ["SELECT 'mart', 'mart_user_engagement', count(*) FROM mart_e", "SELECT 'mart', 'mart_support_metrics', count(*) FROM mart_t"]
)

REPLICATE_SOURCES_SQL = PREAMBLE + " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {c}" for n, c in _STG_TABLES + _FACT_TABLES]
    + ["SELECT 'dim_users', count(DISTINCT user_id) FROM fact_s"]
)

EXTRACT_LOAD_STAGING_SQL = PREAMBLE + " UNION ALL ".join(
    f"""SELECT '{s.table}' AS table_name, (SELECT count(*) FROM {s.source}) AS rows_read,
       (SELECT count(*) FROM chk_{TAGS[s.source]}) AS documents, (SELECT count(*) FROM chk_{TAGS[s.source]} WHERE bad) AS rejected,
       (SELECT count(*) FROM stg_{TAGS[s.source]}) AS staged"""
    for s in ALL_STAGING[:4]
)

TRANSFORM_STAGING_TO_FACTS_SQL = PREAMBLE + " UNION ALL ".join(
    [f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {c}) AS inserted,
       (SELECT count(*) FROM {st}) - (SELECT count(*) FROM {c}) AS rejected, (SELECT count(*) FROM {c}) AS total"""
     for (n, c), (_, st) in zip(_FACT_TABLES, _STG_TABLES)]
    + ["SELECT 'dim_users', count(DISTINCT user_id), 0, count(DISTINCT user_id) FROM fact_s"]
)

def _as_of_staging(spec: StagingSpec) -> str:
    """Staging of ``spec`` as of every distinct export of its source (column ``e``)."""
    fields = ", ".join(_field(c) for c in ("_id", *spec.fields, "exported_at"))
    cut = ", ".join(_cut(c, spec) for c in spec.fields)
    key = ", ".join(f'"{k}"' for k in spec.key)
    return f"""WITH src AS (SELECT {fields} FROM {spec.source}),
cal AS (SELECT DISTINCT exported_at AS e FROM src),
as_of_e AS (SELECT cal.e, src.* FROM cal JOIN src ON src.exported_at <= cal.e
         QUALIFY row_number() OVER (PARTITION BY cal.e, src._id ORDER BY src.exported_at DESC) = 1),
val AS (SELECT e, _id, {cut} FROM as_of_e WHERE NOT ({_bad(spec)})),
stg AS (SELECT * FROM val QUALIFY row_number() OVER (PARTITION BY e, {key} ORDER BY _id) = 1)"""


_TICKETS = next(s for s in ALL_STAGING if s.source == "support_tickets")
_SESSIONS = next(s for s in ALL_STAGING if s.source == "user_sessions")

REPLAY_NIGHTLY_EXPORTS_SQL = _as_of_staging(_TICKETS) + f""",
first AS (SELECT * FROM stg WHERE messages IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY e) = 1)
SELECT ticket_id, user_id, status, issue_type, created_at, updated_at,
       {_dec("sign(" + _TICKET_US + ") * ((abs(" + _TICKET_US + ") + 18000000) // 36000000)", 2, "DECIMAL(8,2)")} AS resolution_time_hours,
       CAST(len(messages) AS INTEGER) AS messages_count
FROM first"""

DIM_USERS_ACCUMULATE_SQL = _as_of_staging(_SESSIONS) + """,
run AS (SELECT e, user_id, min(start_time) AS fs, max(end_time) AS ls, count(*) AS n, sum(len(actions)) AS a
        FROM stg GROUP BY e, user_id)
SELECT user_id, arg_min(fs, e) AS first_seen, arg_max(ls, e) AS last_seen, CAST(sum(n) AS BIGINT) AS total_sessions,
       CASE WHEN count(*) FILTER (WHERE a IS NULL) > 0 THEN NULL ELSE CAST(sum(a) AS BIGINT) END AS total_actions
FROM run GROUP BY user_id"""


STREAM_SESSIONS_TO_FACTS_SQL = f"""
WITH src AS (SELECT {", ".join(_field(c) for c in ("_id", *_SESSIONS.fields, "exported_at"))} FROM user_sessions),
ok AS (SELECT _id, exported_at, {", ".join(_cut(c, _SESSIONS) for c in _SESSIONS.fields)} FROM src
       WHERE NOT ({_bad(_SESSIONS)}) AND pages_visited IS NOT NULL AND actions IS NOT NULL),
first AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY session_id, start_time ORDER BY exported_at, _id) = 1)
SELECT session_id, user_id, start_time, end_time,
       CAST(sign({_US}) * ((abs({_US}) + 500000) // 1000000) AS INTEGER) AS duration_seconds,
       device, CAST(len(pages_visited) AS INTEGER) AS pages_count, CAST(len(actions) AS INTEGER) AS actions_count
FROM first"""


def _stream_windows(width: str) -> str:
    return f"""
WITH src AS (SELECT _id, event_id, {_utc('"timestamp"')} AS ts, event_type, {_utc('exported_at')} AS exported_at
             FROM event_logs WHERE "timestamp" IS NOT NULL),
ex AS (SELECT exported_at, max(ts) AS m FROM src GROUP BY exported_at),
wm AS (SELECT exported_at, max(m) OVER (ORDER BY exported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 48 HOUR AS watermark FROM ex),
kept AS (SELECT src.*, time_bucket(INTERVAL {width}, ts) AS window_start,
                time_bucket(INTERVAL {width}, ts) + INTERVAL {width} AS window_end
         FROM src JOIN wm USING (exported_at)
         WHERE watermark IS NULL OR time_bucket(INTERVAL {width}, ts) + INTERVAL {width} > watermark),
counted AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY exported_at, _id) = 1)"""


STREAM_EVENT_COUNTS_WINDOWED_SQL = _stream_windows("1 HOUR") + """
SELECT window_start, window_end, event_type, count(*) AS events FROM counted GROUP BY ALL"""

STREAM_ERROR_SPIKE_ALERTS_SQL = _stream_windows("15 MINUTE") + """
SELECT window_start, window_end, count(*) AS events, count(*) FILTER (WHERE event_type = 'error') AS errors
FROM counted GROUP BY ALL HAVING count(*) >= 20 AND 10 * count(*) FILTER (WHERE event_type = 'error') >= 3 * count(*)"""


TICKET_VERSIONS_SQL = """
WITH states AS (
  SELECT DISTINCT _id, exported_at AT TIME ZONE 'UTC' AS seen, ticket_id, user_id, status, issue_type,
         created_at AT TIME ZONE 'UTC' AS created_at FROM support_tickets),
marked AS (
  SELECT *, CASE WHEN lag(seen) OVER w IS NULL OR lag(ticket_id) OVER w IS DISTINCT FROM ticket_id
                   OR lag(user_id) OVER w IS DISTINCT FROM user_id OR lag(status) OVER w IS DISTINCT FROM status
                   OR lag(issue_type) OVER w IS DISTINCT FROM issue_type OR lag(created_at) OVER w IS DISTINCT FROM created_at
                 THEN 1 ELSE 0 END AS starts
  FROM states WINDOW w AS (PARTITION BY _id ORDER BY seen)),
islands AS (SELECT *, sum(starts) OVER (PARTITION BY _id ORDER BY seen) AS version FROM marked),
periods AS (
  SELECT _id, version, min(seen) AS valid_from, ticket_id, user_id, status, issue_type, created_at, count(*) AS states
  FROM islands GROUP BY ALL)
SELECT _id, valid_from, lead(valid_from) OVER (PARTITION BY _id ORDER BY version) AS valid_to,
       ticket_id, user_id, status, issue_type, created_at, states FROM periods"""

_ERASED = "user_id = 'user_0000000'"
_COUNTED = {
    "stg_user_sessions": ("stg_s", True), "stg_support_tickets": ("stg_t", True), "stg_moderation_queue": ("stg_r", True),
    "stg_user_recommendations": ("stg_m", True), "fact_sessions": ("fact_s", True), "fact_tickets": ("fact_t", True),
    "fact_reviews": ("fact_r", True), "dim_users": ("(SELECT DISTINCT user_id FROM fact_s)", True), "mart_user_engagement": ("mart_e", True),
    "dim_products": ("(SELECT DISTINCT product_id, user_id FROM fact_r)", "product_id"),
    "mart_support_metrics": ("(SELECT DISTINCT CAST(created_at AS DATE) || issue_type AS k, user_id FROM fact_t)", "k"),
}
ERASE_USERS_SQL = PREAMBLE + " UNION ALL ".join(
    f"\nSELECT '{table}' AS table_name, count({'*' if of is True else f'DISTINCT {of}'}) AS rows_before,"
    f" count({'*' if of is True else f'DISTINCT {of}'}) FILTER (WHERE NOT {_ERASED}) AS rows_after FROM {rows}"
    for table, (rows, of) in _COUNTED.items()
)
INIT_WAREHOUSE_SQL = PREAMBLE + " UNION ALL ".join(
    [f"\nSELECT '{table}' AS table_name, 0 AS created_rows, 0 AS empty_load_rows, count({'*' if of is True else f'DISTINCT {of}'}) AS loaded_rows FROM {rows}"
     for table, (rows, of) in _COUNTED.items()]
    + ["\nSELECT 'stg_event_logs', 0, 0, count(*) FROM stg_e", "\nSELECT 'fact_events', 0, 0, count(*) FROM fact_e",
       "\nSELECT 'dim_date', 2192, 2192, 2192"]
)


STATEMENTS: dict[str, str] = {
    "init_warehouse": INIT_WAREHOUSE_SQL,
    "erase_users": ERASE_USERS_SQL,
    "ticket_versions": TICKET_VERSIONS_SQL,
    "stg_user_sessions": STG_USER_SESSIONS_SQL,
    "stg_event_logs": STG_EVENT_LOGS_SQL,
    "stg_support_tickets": STG_SUPPORT_TICKETS_SQL,
    "stg_moderation_queue": STG_MODERATION_QUEUE_SQL,
    "fact_sessions": FACT_SESSIONS_SQL,
    "fact_events": FACT_EVENTS_SQL,
    "fact_tickets": FACT_TICKETS_SQL,
    "fact_reviews": FACT_REVIEWS_SQL,
    "dim_users": DIM_USERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "top_users_by_time": TOP_USERS_BY_TIME_SQL,
    "support_resolution_rate": SUPPORT_RESOLUTION_RATE_SQL,
    "sessions_by_weekday": SESSIONS_BY_WEEKDAY_SQL,
    "source_counts": SOURCE_COUNTS_SQL,
    "popular_pages_actions": POPULAR_PAGES_ACTIONS_SQL,
    "ticket_status_breakdown": TICKET_STATUS_BREAKDOWN_SQL,
    "time_bounds_violations": TIME_BOUNDS_VIOLATIONS_SQL,
    "quarterly_partition_counts": QUARTERLY_PARTITION_COUNTS_SQL,
    "event_type_hourly_counts": EVENT_TYPE_HOURLY_COUNTS_SQL,
    "product_page_views": PRODUCT_PAGE_VIEWS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "export_batch_counts": EXPORT_BATCH_COUNTS_SQL,
    "session_duration_histogram": SESSION_DURATION_HISTOGRAM_SQL,
    "device_mix_daily": DEVICE_MIX_DAILY_SQL,
    "conversion_funnel_daily": CONVERSION_FUNNEL_DAILY_SQL,
    "user_return_gaps": USER_RETURN_GAPS_SQL,
    "weekly_cohort_retention": WEEKLY_COHORT_RETENTION_SQL,
    "ticket_status_transitions": TICKET_STATUS_TRANSITIONS_SQL,
    "ticket_backlog_daily": TICKET_BACKLOG_DAILY_SQL,
    "moderation_backlog_daily": MODERATION_BACKLOG_DAILY_SQL,
    "sla_breach_tickets": SLA_BREACH_TICKETS_SQL,
    "user_monthly_duration_rank": USER_MONTHLY_DURATION_RANK_SQL,
    "product_rating_trends": PRODUCT_RATING_TRENDS_SQL,
    "review_flag_summary": REVIEW_FLAG_SUMMARY_SQL,
    "recommended_product_counts": RECOMMENDED_PRODUCT_COUNTS_SQL,
    "recommendation_hit_rate": RECOMMENDATION_HIT_RATE_SQL,
    "user_360_profile": USER_360_PROFILE_SQL,
    "product_activity_summary": PRODUCT_ACTIVITY_SUMMARY_SQL,
    "engagement_rollup_periods": ENGAGEMENT_ROLLUP_PERIODS_SQL,
    "overlapping_user_sessions": OVERLAPPING_USER_SESSIONS_SQL,
    "concurrent_sessions_hourly": CONCURRENT_SESSIONS_HOURLY_SQL,
    "ticket_messages_flat": TICKET_MESSAGES_FLAT_SQL,
    "ticket_first_response_time": TICKET_FIRST_RESPONSE_TIME_SQL,
    "moderation_decision_latency": MODERATION_DECISION_LATENCY_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
    "replicate_sources": REPLICATE_SOURCES_SQL,
    "extract_load_staging": EXTRACT_LOAD_STAGING_SQL,
    "transform_staging_to_facts": TRANSFORM_STAGING_TO_FACTS_SQL,
    "replay_nightly_exports": REPLAY_NIGHTLY_EXPORTS_SQL,
    "dim_users_accumulate": DIM_USERS_ACCUMULATE_SQL,
    "stream_sessions_to_facts": STREAM_SESSIONS_TO_FACTS_SQL,
    "stream_ticket_current_state": STG_SUPPORT_TICKETS_SQL,
    "stream_event_counts_windowed": STREAM_EVENT_COUNTS_WINDOWED_SQL,
    "stream_error_spike_alerts": STREAM_ERROR_SPIKE_ALERTS_SQL,
}
