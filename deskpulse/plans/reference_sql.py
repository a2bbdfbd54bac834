"""Reference SQL for DuckDB over the raw tables, used to test the Spark jobs.

Each constant states in plain SQL what one job returns, over views named like
the raw tables (``booking_loads``, ``client_profiles``, ``event_messages``, ...)
with the DuckDB session time zone set to UTC. The shared pieces (silver,
profile attributes, the revenue fact, decoded events) are common table
expressions reused by several statements. Money is summed as integer cents and
rounded half-up with integer division, as the jobs do.
"""

from __future__ import annotations

# ISO-8601 instant: date, 'T' or space, time, optional fraction, optional Z or offset.
ISO = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'"


def _parse(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {ISO}) THEN CAST(try_cast({col} AS TIMESTAMPTZ) AS TIMESTAMP) END"


def _cents(col: str) -> str:
    return f"CAST(round(CASE WHEN NOT isnan({col}) THEN {col} END * 100) AS BIGINT)"


def _nan_last(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) THEN {col} END DESC NULLS LAST"


_BOOKING_ORDER = ", ".join([
    "dt DESC", "client_id DESC NULLS LAST", "space_id DESC NULLS LAST", "workplace_id DESC NULLS LAST",
    "workplace_type DESC NULLS LAST", "status DESC NULLS LAST", "start_ts DESC NULLS LAST", "end_ts DESC NULLS LAST",
    _nan_last("hours"), _nan_last("price_per_hour"), _nan_last("total_price"), "created_at DESC NULLS LAST",
    "isnan(hours) DESC NULLS LAST", "isnan(price_per_hour) DESC NULLS LAST", "isnan(total_price) DESC NULLS LAST",
])


def silver_cte(where: str = "TRUE") -> str:
    """Latest copy per booking (loads matching ``where``), validity filter, parsed times."""
    return f"""silver AS (
  SELECT booking_id, client_id, space_id, workplace_id, workplace_type, status,
         {_parse('start_ts')} AS start_ts, {_parse('end_ts')} AS end_ts,
         hours, price_per_hour, total_price, {_parse('created_at')} AS created_at, dt
  FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY {_BOOKING_ORDER}) AS rn
        FROM booking_loads WHERE {where})
  WHERE rn = 1 AND NOT isnan(total_price) AND total_price >= 0 AND NOT isnan(hours) AND hours > 0
)"""


ATTRS_CTE = """attrs AS (
  SELECT client_id, segment, city FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id
      ORDER BY segment DESC NULLS LAST, city DESC NULLS LAST, registered_at DESC NULLS LAST) AS rn
    FROM client_profiles) WHERE rn = 1
)"""

FACT_CTE = """fact AS (
  SELECT s.client_id, a.segment, a.city, s.space_id, s.workplace_type, s.status, s.total_price, s.hours,
         DATE '2026-06-30' AS event_date
  FROM silver s LEFT JOIN attrs a ON s.client_id = a.client_id
)"""


def decoded_cte(topic: str = "event_messages") -> str:
    """Decoded messages of a topic."""
    return f"""decoded AS (
  SELECT topic_partition, msg_offset, broker_ts, payload,
         json_extract_string(payload, '$.event_id') AS event_id,
         json_extract_string(payload, '$.client_id') AS client_id,
         json_extract_string(payload, '$.event_type') AS event_type,
         json_extract_string(payload, '$.space_id') AS space_id,
         json_extract_string(payload, '$.workplace_id') AS workplace_id,
         json_extract_string(payload, '$.zone') AS zone,
         json_extract_string(payload, '$.event_ts') AS event_ts,
         date_trunc('second', {_parse("json_extract_string(payload, '$.event_ts')")}) AS ts,
         json_extract_string(payload, '$.metadata.device_id') AS device_id,
         CAST(CASE json_extract_string(payload, '$.event_type') WHEN 'check_in' THEN 1
              WHEN 'check_out' THEN -1 ELSE 0 END AS INTEGER) AS people_delta
  FROM {topic}
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND {_parse("json_extract_string(payload, '$.event_ts')")} IS NOT NULL
)"""


DECODED_CTE = decoded_cte()

# Every minute between the first and the last day with gate events, with the people in each place.
_GATE_MINUTES = """gate AS (
  SELECT DISTINCT payload, {place}, ts, people_delta FROM decoded WHERE {known}
), span AS (
  SELECT date_trunc('day', min(ts)) AS first_day, date_trunc('day', max(ts)) AS last_day, min(ts) AS first_ts, max(ts) AS last_ts FROM gate
), grid AS (
  SELECT DISTINCT {place}, m.minute
  FROM {places}, (SELECT unnest(generate_series(first_day, last_day + INTERVAL 1439 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM span) m
), people AS (
  SELECT {place}, minute, sum(coalesce(delta, 0)) OVER (PARTITION BY {place}, CAST(minute AS DATE) ORDER BY minute) AS people
  FROM grid LEFT JOIN (SELECT {place}, date_trunc('minute', ts) AS minute, sum(people_delta) AS delta FROM gate GROUP BY ALL)
    USING ({place}, minute)
)"""

WORKPLACE_LOC_CTE = """wloc AS (
  SELECT workplace_id, space_id, zone FROM (
    SELECT *, row_number() OVER (PARTITION BY workplace_id ORDER BY space_id DESC NULLS LAST, zone DESC NULLS LAST) AS rn
    FROM workplaces) WHERE rn = 1
)"""

SLIDING_CTE = """sliding AS (
  SELECT date_trunc('minute', ts) - k * INTERVAL 1 MINUTE AS window_start,
         date_trunc('minute', ts) - k * INTERVAL 1 MINUTE + INTERVAL 5 MINUTE AS window_end,
         space_id, zone, CAST(sum(people_delta) AS BIGINT) AS people_delta, CAST(count(*) AS BIGINT) AS event_count
  FROM decoded, range(0, 5) AS r(k)
  GROUP BY ALL
)"""

MINUTE_CTE = """minutes AS (
  SELECT date_trunc('minute', ts) AS window_start, date_trunc('minute', ts) + INTERVAL 5 MINUTE AS window_end,
         space_id, zone, CAST(sum(people_delta) AS BIGINT) AS people_delta, CAST(count(*) AS BIGINT) AS event_count
  FROM decoded WHERE space_id IS NOT NULL AND zone IS NOT NULL
  GROUP BY ALL
)"""

HEADCOUNT_CTE = """headcount AS (
  SELECT space_id, zone, minute,
         CAST(sum(delta) OVER (PARTITION BY space_id, zone, CAST(minute AS DATE) ORDER BY minute
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS headcount
  FROM (SELECT space_id, zone, date_trunc('minute', ts) AS minute, sum(people_delta) AS delta
        FROM decoded WHERE space_id IS NOT NULL AND zone IS NOT NULL GROUP BY ALL)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _features(source: str, as_of: str) -> str:
    return f"""m AS (
  SELECT client_id, sum({_cents('total_price')}) AS cents, count({_cents('total_price')}) AS n,
         count(booking_id) AS b, sum(CASE WHEN status = 'CANCELLED' THEN 1 ELSE 0 END) AS c, count(*) AS r
  FROM {source} WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT a.client_id, a.segment, a.city,
       coalesce(CAST((2 * m.cents + m.n) // (2 * m.n) AS DOUBLE) / 100.0, 0.0) AS avg_booking_value_30d,
       CAST(coalesce(m.b, 0) AS BIGINT) AS bookings_30d,
       coalesce(CAST((2000 * m.c + m.r) // (2 * m.r) AS DOUBLE) / 1000.0, 0.0) AS cancelled_booking_rate_30d,
       coalesce(CAST(m.cents AS DOUBLE) / 100.0, 0.0) AS total_revenue_30d,
       TIMESTAMP '{as_of}' AS event_timestamp
FROM attrs a LEFT JOIN m ON a.client_id = m.client_id"""


def _features_cte(source: str, as_of: str) -> str:
    """The client features as a ``feats`` CTE."""
    return _features(source, as_of).replace("\nSELECT a.client_id", ",\nfeats AS (SELECT a.client_id", 1) + ")"


BRONZE_TO_SILVER_BOOKINGS = _with(silver_cte()) + "SELECT * FROM silver"

SILVER_BOOKINGS_AS_OF = _with(silver_cte("dt <= DATE '2026-05-31'")) + "SELECT * FROM silver"

CLIENT_FEATURE_SNAPSHOT = _with(silver_cte(), ATTRS_CTE, _features("silver", "2026-06-30 03:00:00"))

TRAILING_CLIENT_FEATURES = _with(
    silver_cte(), ATTRS_CTE,
    """recent AS (SELECT * FROM silver WHERE created_at > TIMESTAMP '2026-06-30 03:00:00' - INTERVAL 30 DAY
                                         AND created_at <= TIMESTAMP '2026-06-30 03:00:00')""",
    _features("recent", "2026-06-30 03:00:00"),
)

GOLD_ACTIVE_CLIENT_FEATURES = _with(silver_cte(), ATTRS_CTE) + f"""
, m AS (
  SELECT client_id, sum({_cents('total_price')}) AS cents, count({_cents('total_price')}) AS n,
         count(booking_id) AS b, sum(CASE WHEN status = 'CANCELLED' THEN 1 ELSE 0 END) AS c, count(status) AS r
  FROM silver GROUP BY client_id
)
SELECT m.client_id, a.segment, a.city,
       CAST((2 * m.cents + m.n) // (2 * m.n) AS DOUBLE) / 100.0 AS avg_booking_value_30d,
       CAST(m.b AS BIGINT) AS bookings_30d,
       CASE WHEN m.r > 0 THEN CAST((2000 * m.c + m.r) // (2 * m.r) AS DOUBLE) / 1000.0 END AS cancelled_booking_rate_30d,
       CAST(m.cents AS DOUBLE) / 100.0 AS total_revenue_30d
FROM m LEFT JOIN attrs a ON m.client_id = a.client_id"""

BOOKING_REVENUE_FACT = _with(silver_cte(), ATTRS_CTE, FACT_CTE) + "SELECT * FROM fact"

_FACT = _with(silver_cte(), ATTRS_CTE, FACT_CTE)

REVENUE_BY_SEGMENT = _FACT + f"""SELECT segment AS label,
  coalesce(CAST(sum({_cents('total_price')}) AS DOUBLE) / 100.0, 0.0) AS value,
  count(DISTINCT client_id) AS clients FROM fact GROUP BY segment"""

SEGMENT_DRILLDOWN = _FACT + f"""SELECT space_id AS label,
  coalesce(CAST(sum({_cents('total_price')}) AS DOUBLE) / 100.0, 0.0) AS value,
  count(DISTINCT client_id) AS clients FROM fact WHERE segment = 'corporate' GROUP BY space_id"""

REVENUE_BY_CITY = _FACT + f"""SELECT city, CAST(sum({_cents('total_price')}) AS DOUBLE) / 100.0 AS total_revenue,
  count(client_id) AS booking_count, count(DISTINCT client_id) AS client_count FROM fact GROUP BY city"""

BOOKINGS_BY_SPACE_STATUS = _FACT + f"""SELECT space_id, workplace_type, status, count(client_id) AS booking_count,
  CAST(sum({_cents('total_price')}) AS DOUBLE) / 100.0 AS total_revenue,
  CAST(sum({_cents('total_price')}) AS DOUBLE) / CAST(100 * count({_cents('total_price')}) AS DOUBLE) AS mean_booking_value,
  count(DISTINCT client_id) AS client_count
FROM fact GROUP BY space_id, workplace_type, status"""

CANCELLATION_RATE_BY_SEGMENT_CITY = _FACT + f"""SELECT segment, city, count(*) AS bookings,
  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
  CAST((2000 * count(*) FILTER (WHERE status = 'CANCELLED') + count(*)) // (2 * count(*)) AS DOUBLE) / 1000.0 AS cancel_rate,
  coalesce(CAST(sum({_cents('total_price')}) FILTER (WHERE status = 'CANCELLED') AS DOUBLE) / 100.0, 0.0) AS cancelled_revenue
FROM fact GROUP BY segment, city"""

TOP_SPACES_BY_REVENUE = _FACT + f"""SELECT CAST(row_number() OVER (ORDER BY cents DESC, space_id) AS INTEGER) AS rank,
  space_id, CAST(cents AS DOUBLE) / 100.0 AS revenue
FROM (SELECT space_id, sum({_cents('total_price')}) AS cents FROM fact WHERE space_id IS NOT NULL GROUP BY space_id)
ORDER BY rank LIMIT 10"""

WEEKLY_REVENUE_BY_SEGMENT = _with(silver_cte(), ATTRS_CTE) + f"""SELECT
  CAST(date_trunc('week', CAST(s.start_ts AS DATE)) AS DATE) AS week_start, a.segment,
  CAST(sum({_cents('s.total_price')}) AS DOUBLE) / 100.0 AS revenue, count(*) AS bookings,
  count(DISTINCT s.client_id) AS clients
FROM silver s LEFT JOIN attrs a ON s.client_id = a.client_id
WHERE s.start_ts IS NOT NULL GROUP BY ALL"""

BOOKING_METRICS_OVER_TIME = _with(silver_cte()) + f"""SELECT date_trunc('month', start_ts) AS start_ts_month, workplace_type,
  CAST(sum({_cents('total_price')}) AS DOUBLE) / 100.0 AS total_revenue, count(client_id) AS booking_count,
  count(DISTINCT client_id) AS client_count,
  CAST(sum({_cents('total_price')}) AS DOUBLE) / CAST(100 * count({_cents('total_price')}) AS DOUBLE) AS mean_booking_value
FROM silver GROUP BY ALL"""

BOOKING_DEMAND_BY_DAY_TYPE = _with(silver_cte()) + f"""SELECT CAST(start_ts AS DATE) AS day, workplace_type,
  count(*) AS bookings, sum(hours) AS booked_hours, CAST(sum({_cents('total_price')}) AS DOUBLE) / 100.0 AS revenue
FROM silver WHERE start_ts IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' GROUP BY ALL"""

SEGMENT_SUMMARY = _with(silver_cte(), ATTRS_CTE, _features_cte("silver", "2026-06-30 03:00:00")) + f"""
, seg AS (
  SELECT segment, CAST(sum({_cents('avg_booking_value_30d')}) AS DOUBLE) / CAST(100 * count(*) AS DOUBLE) AS avg_booking_value,
         count(*) AS client_count, CAST(sum({_cents('total_revenue_30d')}) AS DOUBLE) / 100.0 AS revenue
  FROM feats WHERE segment IS NOT NULL GROUP BY segment
)
SELECT segment, avg_booking_value, client_count, revenue,
  CAST(round_even(100.0 * avg_booking_value / greatest((SELECT max(avg_booking_value) FROM seg), 1.0), 0) AS BIGINT) AS bar_pct
FROM seg ORDER BY segment"""

BOOKING_STATUS_TRANSITIONS = f"""WITH per_load AS (
  SELECT booking_id, dt, status FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id, dt ORDER BY {_BOOKING_ORDER.replace('dt DESC, ', '')}) AS rn
    FROM booking_loads) WHERE rn = 1
), steps AS (
  SELECT booking_id, lag(status) OVER (PARTITION BY booking_id ORDER BY dt) AS from_status, status AS to_status,
         row_number() OVER (PARTITION BY booking_id ORDER BY dt) AS n
  FROM per_load
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT booking_id) AS bookings
FROM steps WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

_EVENT_ORDER = ", ".join([
    "dt DESC", "booking_id DESC NULLS LAST", "client_id DESC NULLS LAST", "space_id DESC NULLS LAST",
    "event_type DESC NULLS LAST", "event_ts DESC NULLS LAST", _nan_last("amount"), "isnan(amount) DESC NULLS LAST",
])

LATEST_BOOKING_EVENTS_CTE = f"""ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_EVENT_ORDER}) AS rn
                 FROM booking_events WHERE event_id IS NOT NULL) WHERE rn = 1
)"""

BOOKING_EVENT_RECONCILIATION = _with(silver_cte(), LATEST_BOOKING_EVENTS_CTE) + """SELECT e.event_id, e.booking_id,
  CASE WHEN s.booking_id IS NULL THEN 'missing_booking'
       WHEN e.amount IS NULL OR isnan(e.amount) OR e.amount <> s.total_price THEN 'amount_mismatch'
       WHEN (e.event_type = 'booking_cancelled' AND s.status IS DISTINCT FROM 'CANCELLED')
         OR (e.event_type = 'booking_confirmed' AND s.status IS NOT DISTINCT FROM 'CANCELLED') THEN 'status_mismatch'
       ELSE 'ok' END AS issue
FROM ev e LEFT JOIN silver s ON e.booking_id = s.booking_id"""

DAILY_BOOKING_EVENT_TOTALS = _with(LATEST_BOOKING_EVENTS_CTE) + f"""SELECT CAST({_parse('event_ts')} AS DATE) AS day,
  event_type, count(event_id) AS events, CAST(sum({_cents('amount')}) AS DOUBLE) / 100.0 AS amount
FROM ev WHERE {_parse('event_ts')} IS NOT NULL GROUP BY ALL"""

WORKPLACE_EVENTS_DECODED = _with(DECODED_CTE) + """SELECT topic_partition, msg_offset, event_id, client_id, event_type,
  space_id, workplace_id, zone, event_ts, ts, device_id, people_delta FROM decoded"""

EVENT_DECODE_ERROR_REPORT = f"""WITH r AS (
  SELECT broker_ts,
    CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'invalid_json'
         WHEN json_extract_string(payload, '$.event_ts') IS NULL THEN 'missing_event_ts'
         WHEN {_parse("json_extract_string(payload, '$.event_ts')")} IS NULL THEN 'bad_event_ts' END AS reason
  FROM event_messages
)
SELECT CAST(date_trunc('hour', broker_ts) AS TIMESTAMP) AS hour, reason, count(*) AS messages
FROM r WHERE reason IS NOT NULL GROUP BY ALL"""

OCCUPANCY_SLIDING_BATCH = _with(DECODED_CTE, SLIDING_CTE) + "SELECT * FROM sliding"

OCCUPANCY_BY_MINUTE_EXPORT = _with(DECODED_CTE, MINUTE_CTE) + "SELECT * FROM minutes ORDER BY window_start, space_id, zone"

OCCUPANCY_TUMBLING = _with(DECODED_CTE) + """SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, space_id, zone,
  CAST(sum(people_delta) AS BIGINT) AS people_delta, CAST(count(*) AS BIGINT) AS event_count
FROM decoded GROUP BY ALL"""

UTILIZATION_BY_SPACE = _with(DECODED_CTE, SLIDING_CTE) + """SELECT space_id,
  CAST(sum(people_delta) AS BIGINT) AS utilization_delta, CAST(sum(event_count) AS BIGINT) AS event_count
FROM sliding GROUP BY space_id"""

HOURLY_UTILIZATION_BY_ZONE = _with(DECODED_CTE, SLIDING_CTE) + """SELECT date_trunc('hour', window_start) AS hour,
  space_id, zone, CAST(sum(people_delta) AS BIGINT) AS utilization_delta, CAST(sum(event_count) AS BIGINT) AS event_count
FROM sliding GROUP BY ALL"""

ZONE_TIMESERIES = _with(DECODED_CTE, SLIDING_CTE) + """SELECT window_start AS time, space_id || ' / ' || zone AS zone,
  CAST(sum(people_delta) AS BIGINT) AS value
FROM sliding GROUP BY window_start, space_id || ' / ' || zone ORDER BY time"""

SPACE_SUMMARY = _with(DECODED_CTE, MINUTE_CTE) + """, s AS (
  SELECT space_id, zone, CAST(sum(people_delta) AS BIGINT) AS people_delta, CAST(sum(event_count) AS BIGINT) AS event_count
  FROM minutes GROUP BY ALL
)
SELECT *, CAST(round_even(100.0 * event_count / greatest((SELECT max(event_count) FROM s), 1), 0) AS BIGINT) AS bar_pct FROM s"""

RUNNING_ZONE_HEADCOUNT = _with(DECODED_CTE, HEADCOUNT_CTE) + "SELECT * FROM headcount"

ZONE_CAPACITY_UTILIZATION = _with(DECODED_CTE, HEADCOUNT_CTE) + """, cap AS (
  SELECT space_id, zone, CAST(sum(capacity) AS BIGINT) AS capacity FROM (SELECT DISTINCT * FROM workplaces) GROUP BY ALL
), peaks AS (
  SELECT space_id, zone, CAST(minute AS DATE) AS day, max(headcount) AS peak_headcount FROM headcount GROUP BY ALL
)
SELECT p.space_id, p.zone, p.day, p.peak_headcount, c.capacity,
  CASE WHEN c.capacity > 0 THEN p.peak_headcount / CAST(c.capacity AS DOUBLE) END AS utilization
FROM peaks p LEFT JOIN cap c ON p.space_id = c.space_id AND p.zone = c.zone"""

LOCATE_WORKPLACE_EVENTS = _with(DECODED_CTE, WORKPLACE_LOC_CTE) + """SELECT d.topic_partition, d.msg_offset, d.workplace_id,
  CASE WHEN w.workplace_id IS NOT NULL THEN w.space_id ELSE d.space_id END AS space_id,
  CASE WHEN w.workplace_id IS NOT NULL THEN w.zone ELSE d.zone END AS zone,
  w.workplace_id IS NOT NULL AS located
FROM decoded d LEFT JOIN wloc w ON d.workplace_id = w.workplace_id"""

EVENT_LOCATION_MISMATCHES = _with(DECODED_CTE, WORKPLACE_LOC_CTE) + """SELECT d.workplace_id, count(*) AS events,
  count(*) FILTER (WHERE d.space_id IS DISTINCT FROM w.space_id OR d.zone IS DISTINCT FROM w.zone) AS mismatched
FROM decoded d JOIN wloc w ON d.workplace_id = w.workplace_id
WHERE d.space_id IS NOT NULL AND d.zone IS NOT NULL GROUP BY d.workplace_id"""

LATE_EVENT_AUDIT = _with(DECODED_CTE) + """, w AS (
  SELECT topic_partition, msg_offset, ts,
    max(ts) OVER (ORDER BY broker_ts, topic_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 10 SECOND AS watermark
  FROM decoded
)
SELECT topic_partition, msg_offset, ts, watermark,
  CAST(epoch(watermark) - epoch(ts) + 10 AS BIGINT) AS lateness_seconds
FROM w WHERE ts < watermark"""

DEDUPLICATED_WORKPLACE_EVENTS = _with(DECODED_CTE) + """SELECT topic_partition, msg_offset, event_id, client_id, event_type,
  space_id, workplace_id, zone, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY broker_ts, topic_partition, msg_offset) AS rn FROM decoded)
WHERE rn = 1"""

WORKPLACE_VISIT_SESSIONS = _with(DECODED_CTE) + """, e AS (
  SELECT DISTINCT client_id, workplace_id, event_type, ts,
    CASE WHEN event_type = 'check_out' THEN 0 ELSE 1 END AS rnk
  FROM decoded WHERE client_id IS NOT NULL AND workplace_id IS NOT NULL AND event_type IN ('check_in', 'check_out')
), n AS (
  SELECT *, lead(rnk) OVER w AS next_rnk, lead(ts) OVER w AS next_ts
  FROM e WINDOW w AS (PARTITION BY client_id, workplace_id ORDER BY ts, rnk)
)
SELECT client_id, workplace_id, ts AS check_in_ts,
  CASE WHEN next_rnk = 0 THEN next_ts END AS check_out_ts,
  CASE WHEN next_rnk = 0 THEN CAST(epoch(next_ts) - epoch(ts) AS BIGINT) END AS duration_seconds
FROM n WHERE rnk = 1"""

CLIENT_DAILY_ACTIVITY = _with(DECODED_CTE, silver_cte()) + f""", c AS (
  SELECT client_id, CAST(ts AS DATE) AS day, count(*) AS check_ins FROM decoded
  WHERE event_type = 'check_in' AND client_id IS NOT NULL GROUP BY ALL
), b AS (
  SELECT client_id, CAST(created_at AS DATE) AS day, count(*) AS bookings_created, sum({_cents('total_price')}) AS cents
  FROM silver WHERE client_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT coalesce(c.client_id, b.client_id) AS client_id, coalesce(c.day, b.day) AS day,
  CAST(coalesce(c.check_ins, 0) AS BIGINT) AS check_ins, CAST(coalesce(b.bookings_created, 0) AS BIGINT) AS bookings_created,
  coalesce(CAST(b.cents AS DOUBLE) / 100.0, 0.0) AS booking_value
FROM c FULL OUTER JOIN b ON c.client_id = b.client_id AND c.day = b.day"""

RUN_KPIS = _with(silver_cte(), ATTRS_CTE, DECODED_CTE, MINUTE_CTE) + """SELECT
  (SELECT count(*) FROM attrs) AS client_feature_rows, (SELECT count(*) FROM minutes) AS occupancy_rows"""


BOOKING_NO_SHOWS = _with(silver_cte(), decoded_cte("gate_messages")) + """, span AS (SELECT min(ts) AS lo, max(ts) AS hi FROM decoded),
judged AS (
  SELECT s.* FROM silver s, span
  WHERE s.status IN ('ACTIVE', 'COMPLETED') AND s.client_id IS NOT NULL AND s.workplace_id IS NOT NULL
    AND s.start_ts IS NOT NULL AND s.end_ts IS NOT NULL AND s.start_ts >= span.lo AND s.end_ts <= span.hi
), att AS (
  SELECT j.space_id, CAST(j.start_ts AS DATE) AS day,
    EXISTS (SELECT 1 FROM decoded d WHERE d.event_type = 'check_in' AND d.client_id = j.client_id
            AND d.workplace_id = j.workplace_id AND d.ts >= j.start_ts - INTERVAL 15 MINUTE AND d.ts <= j.end_ts) AS attended
  FROM judged j
)
SELECT space_id, day, count(*) AS bookings, count(*) FILTER (WHERE NOT attended) AS no_shows,
  CAST((2000 * count(*) FILTER (WHERE NOT attended) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000.0 AS no_show_rate
FROM att GROUP BY ALL"""


FEATURE_DRIFT_BY_SEGMENT = f"""WITH d AS (
  SELECT segment, CAST(event_timestamp AS DATE) AS day, count(*) AS rows,
    sum({_cents('avg_booking_value_30d')}) AS value_cents, count({_cents('avg_booking_value_30d')}) AS valued,
    sum(bookings_30d) AS bookings, count(bookings_30d) AS counted,
    sum(CAST(round(CASE WHEN NOT isnan(cancelled_booking_rate_30d) THEN cancelled_booking_rate_30d END * 1000) AS BIGINT)) AS rate_milli,
    count(CASE WHEN NOT isnan(cancelled_booking_rate_30d) THEN cancelled_booking_rate_30d END) AS rated
  FROM feature_snapshots WHERE segment IS NOT NULL GROUP BY ALL
), m AS (
  SELECT segment, day, rows,
    CASE WHEN valued > 0 THEN CAST(value_cents AS DOUBLE) / CAST(valued * 100 AS DOUBLE) END AS mean_avg_booking_value,
    CASE WHEN counted <> 0 THEN CAST(bookings AS DOUBLE) / CAST(counted AS DOUBLE) END AS mean_bookings,
    CASE WHEN rated > 0 THEN CAST(rate_milli AS DOUBLE) / CAST(rated * 1000 AS DOUBLE) END AS mean_cancel_rate
  FROM d
), c AS (
  SELECT *, lag(mean_avg_booking_value) OVER (PARTITION BY segment ORDER BY day) AS prev FROM m
)
SELECT segment, day, rows, mean_avg_booking_value, mean_bookings, mean_cancel_rate,
  CASE WHEN prev <> 0 THEN (mean_avg_booking_value - prev) * 100.0 / prev END AS avg_value_change_pct,
  coalesce(abs(CASE WHEN prev <> 0 THEN (mean_avg_booking_value - prev) * 100.0 / prev END) > 20.0, FALSE) AS drifted
FROM c"""


def _load_checks(table: str, rules: list[tuple[str, str]]) -> str:
    cols = ",\n  ".join(f"{expr} AS {name}" for name, expr in rules)
    unions = "\nUNION ALL ".join(
        f"SELECT dt, '{name}' AS rule, CAST({name} AS BIGINT) AS unexpected_count, {name} = 0 AS success, rows, "
        f"({' AND '.join(f'{n} = 0' for n, _ in rules)}) AS load_passed FROM agg"
        for name, _ in rules
    )
    return f"WITH agg AS (SELECT dt, count(*) AS rows,\n  {cols}\nFROM {table} GROUP BY dt)\n{unions}"


BOOKING_CSV_INGESTION = _load_checks("booking_loads", [
    ("unique_booking_id", "count(*) - count(DISTINCT booking_id)"),
    ("total_price_non_negative", "count(*) FILTER (WHERE total_price IS NULL OR isnan(total_price) OR total_price < 0)"),
    ("hours_positive", "count(*) FILTER (WHERE hours IS NULL OR isnan(hours) OR hours <= 0)"),
    ("status_in_set", "count(*) FILTER (WHERE status IS NULL OR status NOT IN ('ACTIVE', 'CANCELLED', 'COMPLETED'))"),
    ("required_not_null", "count(*) FILTER (WHERE client_id IS NULL OR space_id IS NULL OR workplace_id IS NULL OR created_at IS NULL)"),
])

BOOKING_EVENT_INGESTION = _load_checks("booking_events", [
    ("unique_event_id", "count(*) - count(DISTINCT event_id)"),
    ("amount_non_negative", "count(*) FILTER (WHERE amount IS NULL OR isnan(amount) OR amount < 0)"),
    ("event_type_in_set", "count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('booking_confirmed', 'booking_cancelled'))"),
])

BRONZE_BACKFILL = f"""WITH checks AS ({BOOKING_CSV_INGESTION})
SELECT * FROM booking_loads WHERE dt IN (SELECT dt FROM checks WHERE load_passed)"""

FEATURE_STORE_DAILY_QUALITY = """SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS rows,
  count(*) - count(DISTINCT client_id) AS duplicate_client_id,
  CAST(count(*) FILTER (WHERE client_id IS NULL) + count(*) FILTER (WHERE segment IS NULL)
     + count(*) FILTER (WHERE city IS NULL) + count(*) FILTER (WHERE avg_booking_value_30d IS NULL)
     + count(*) FILTER (WHERE bookings_30d IS NULL) + count(*) FILTER (WHERE cancelled_booking_rate_30d IS NULL)
     + count(*) FILTER (WHERE total_revenue_30d IS NULL) + count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT)
    AS null_required_fields,
  count(*) FILTER (WHERE avg_booking_value_30d < 0) AS negative_avg,
  (count(*) - count(DISTINCT client_id)) = 0
    AND count(*) FILTER (WHERE client_id IS NULL OR segment IS NULL OR city IS NULL OR avg_booking_value_30d IS NULL
      OR bookings_30d IS NULL OR cancelled_booking_rate_30d IS NULL OR total_revenue_30d IS NULL OR event_timestamp IS NULL) = 0
    AND count(*) FILTER (WHERE avg_booking_value_30d < 0) = 0 AS passed
FROM feature_snapshots GROUP BY ALL"""

_SNAPSHOT_ORDER = ", ".join([
    "event_timestamp DESC", "segment DESC NULLS LAST", "city DESC NULLS LAST", _nan_last("avg_booking_value_30d"),
    "bookings_30d DESC NULLS LAST", _nan_last("cancelled_booking_rate_30d"), _nan_last("total_revenue_30d"),
])


def _latest_in(start: str, end: str) -> str:
    return f"""SELECT client_id, segment, city, avg_booking_value_30d, bookings_30d, cancelled_booking_rate_30d,
  total_revenue_30d, CAST(event_timestamp AS TIMESTAMP) AS event_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY {_SNAPSHOT_ORDER}) AS rn FROM feature_snapshots
  WHERE CAST(event_timestamp AS TIMESTAMP) BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}') WHERE rn = 1"""


LATEST_FEATURES = _latest_in("2026-06-22 00:00:00", "2026-06-29 00:00:00")

FEATURE_MATERIALIZATION = f"""WITH r1 AS ({_latest_in('2026-06-15 00:00:00', '2026-06-22 00:00:00')}),
r2 AS ({_latest_in('2026-06-22 00:00:00', '2026-06-29 00:00:00')})
SELECT * FROM r2 UNION ALL SELECT * FROM r1 WHERE client_id NOT IN (SELECT client_id FROM r2)"""

FEATURE_VIEW_PROJECTION = """SELECT client_id, CAST(event_timestamp AS TIMESTAMP) AS event_timestamp, segment, city,
  CAST(avg_booking_value_30d AS FLOAT) AS avg_booking_value_30d, bookings_30d,
  CAST(cancelled_booking_rate_30d AS FLOAT) AS cancelled_booking_rate_30d, CAST(total_revenue_30d AS FLOAT) AS total_revenue_30d
FROM feature_snapshots"""

POINT_IN_TIME_JOIN = f"""WITH cand AS (
  SELECT l.lookup_id, l.client_id, CAST(l.lookup_ts AS TIMESTAMP) AS lookup_ts, s.segment, s.city,
    s.avg_booking_value_30d, s.bookings_30d, s.cancelled_booking_rate_30d, s.total_revenue_30d,
    CAST(s.event_timestamp AS TIMESTAMP) AS feature_timestamp,
    row_number() OVER (PARTITION BY l.lookup_id ORDER BY {_SNAPSHOT_ORDER.replace('event_timestamp DESC', 's.event_timestamp DESC NULLS LAST').replace('segment', 's.segment').replace('city', 's.city').replace('avg_booking', 's.avg_booking').replace('bookings_30d', 's.bookings_30d').replace('cancelled_booking', 's.cancelled_booking').replace('total_revenue', 's.total_revenue')}) AS rn
  FROM feature_lookups l LEFT JOIN feature_snapshots s
    ON s.client_id = l.client_id AND s.event_timestamp <= l.lookup_ts AND s.event_timestamp >= l.lookup_ts - INTERVAL 7 DAY
)
SELECT lookup_id, client_id, lookup_ts, segment, city, avg_booking_value_30d, bookings_30d,
  cancelled_booking_rate_30d, total_revenue_30d, feature_timestamp FROM cand WHERE rn = 1"""

BRONZE_RETENTION_SPLIT = """SELECT 'bookings' AS dataset, dt, count(*) AS rows, dt > DATE '2026-06-30' - INTERVAL 365 DAY AS live
FROM booking_loads GROUP BY dt
UNION ALL
SELECT 'booking_events', dt, count(*), dt > DATE '2026-06-30' - INTERVAL 365 DAY FROM booking_events GROUP BY dt"""

FEATURE_CONTRACT_CHECK = _with(silver_cte(), ATTRS_CTE, _features_cte("silver", "2026-06-30 03:00:00")) + """
SELECT 'schema_mismatch' AS metric, 0.0 AS value, 0.0 AS threshold, TRUE AS passed
UNION ALL SELECT 'duplicate_client_id', CAST(count(*) - count(DISTINCT client_id) AS DOUBLE), 0.0,
  count(*) - count(DISTINCT client_id) = 0 FROM feats
UNION ALL SELECT 'null_required_fields', CAST(count(*) FILTER (WHERE client_id IS NULL) + count(*) FILTER (WHERE segment IS NULL)
  + count(*) FILTER (WHERE city IS NULL) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE client_id IS NULL OR segment IS NULL OR city IS NULL) = 0 FROM feats
UNION ALL SELECT 'negative_avg_booking_value', CAST(count(*) FILTER (WHERE avg_booking_value_30d < 0) AS DOUBLE), 0.0,
  count(*) FILTER (WHERE avg_booking_value_30d < 0) = 0 FROM feats
UNION ALL SELECT 'freshness_lag_hours', 1.0, 4.0, TRUE"""


ZONE_PEAK_HOURS = _with(decoded_cte("gate_messages"), _GATE_MINUTES.format(
    place="space_id, zone", known="space_id IS NOT NULL AND zone IS NOT NULL", places="gate")) + """, hours AS (
  SELECT space_id, zone, CAST(isodow(minute) AS INTEGER) AS weekday, CAST(hour(minute) AS INTEGER) AS peak_hour,
         CAST(sum(people) AS DOUBLE) / count(*) AS mean_headcount
  FROM people GROUP BY ALL
) SELECT * FROM hours
WHERE (space_id, zone, weekday) IN (SELECT (space_id, zone, CAST(isodow(ts) AS INTEGER)) FROM gate)
QUALIFY row_number() OVER (PARTITION BY space_id, zone, weekday ORDER BY mean_headcount DESC, peak_hour) = 1"""

BOOKED_VS_ACTUAL_OCCUPANCY = _with(silver_cte(), decoded_cte("gate_messages"), _GATE_MINUTES.format(
    place="space_id", known="space_id IS NOT NULL",
    places="(SELECT space_id FROM gate UNION SELECT space_id FROM silver WHERE space_id IS NOT NULL)")) + """, cap AS (
  SELECT workplace_id, max(capacity) AS capacity FROM workplaces GROUP BY ALL
), seats AS (
  SELECT space_id, minute, sum(coalesce(capacity, 1)) AS seats
  FROM silver LEFT JOIN cap USING (workplace_id)
  JOIN (SELECT DISTINCT minute FROM grid) m ON start_ts <= minute AND minute < end_ts
  WHERE space_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' GROUP BY ALL
), hours AS (
  SELECT space_id, date_trunc('hour', minute) AS hour, CAST(sum(coalesce(seats, 0)) AS DOUBLE) / 60 AS booked_seats,
         CAST(sum(people) AS DOUBLE) / 60 AS headcount, bool_or(people <> 0 OR coalesce(seats, 0) <> 0) AS used
  FROM people LEFT JOIN seats USING (space_id, minute) GROUP BY ALL
) SELECT space_id, hour, booked_seats, headcount, headcount - booked_seats AS difference
FROM hours, span WHERE used AND hour BETWEEN date_trunc('hour', first_ts) AND date_trunc('hour', last_ts)"""

# A daily run changes a client's online row when its newest row of the last 7 days is newer than after the run before.
ONLINE_FEATURE_CHANGE_FEED = f"""WITH runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-05-01 04:00:00', TIMESTAMP '2026-06-29 04:00:00', INTERVAL 1 DAY)) AS run_ts
), newest AS (
  SELECT run_ts, f.* FROM runs JOIN (SELECT * REPLACE (CAST(event_timestamp AS TIMESTAMP) AS event_timestamp) FROM feature_snapshots) f
    ON event_timestamp BETWEEN run_ts - INTERVAL 7 DAY AND run_ts
  QUALIFY row_number() OVER (PARTITION BY run_ts, client_id ORDER BY event_timestamp DESC, segment DESC NULLS LAST,
    city DESC NULLS LAST, {_nan_last('avg_booking_value_30d')}, bookings_30d DESC NULLS LAST,
    {_nan_last('cancelled_booking_rate_30d')}, {_nan_last('total_revenue_30d')}) = 1
) SELECT run_ts, client_id, segment, city, avg_booking_value_30d, bookings_30d, cancelled_booking_rate_30d, total_revenue_30d, event_timestamp
FROM newest
QUALIFY event_timestamp > coalesce(max(event_timestamp) OVER (PARTITION BY client_id ORDER BY run_ts
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TIMESTAMP '1970-01-01')"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "bronze_to_silver_bookings": BRONZE_TO_SILVER_BOOKINGS,
        "silver_bookings_as_of": SILVER_BOOKINGS_AS_OF,
        "silver_bookings_incremental_merge": BRONZE_TO_SILVER_BOOKINGS,
        "client_feature_snapshot": CLIENT_FEATURE_SNAPSHOT,
        "trailing_client_features": TRAILING_CLIENT_FEATURES,
        "gold_active_client_features": GOLD_ACTIVE_CLIENT_FEATURES,
        "booking_revenue_fact": BOOKING_REVENUE_FACT,
        "revenue_by_segment": REVENUE_BY_SEGMENT,
        "segment_drilldown": SEGMENT_DRILLDOWN,
        "revenue_by_city": REVENUE_BY_CITY,
        "bookings_by_space_status": BOOKINGS_BY_SPACE_STATUS,
        "cancellation_rate_by_segment_city": CANCELLATION_RATE_BY_SEGMENT_CITY,
        "top_spaces_by_revenue": TOP_SPACES_BY_REVENUE,
        "weekly_revenue_by_segment": WEEKLY_REVENUE_BY_SEGMENT,
        "booking_demand_by_day_type": BOOKING_DEMAND_BY_DAY_TYPE,
        "booking_metrics_over_time": BOOKING_METRICS_OVER_TIME,
        "segment_summary": SEGMENT_SUMMARY,
        "booking_status_transitions": BOOKING_STATUS_TRANSITIONS,
        "booking_event_reconciliation": BOOKING_EVENT_RECONCILIATION,
        "daily_booking_event_totals": DAILY_BOOKING_EVENT_TOTALS,
        "workplace_events_decoded": WORKPLACE_EVENTS_DECODED,
        "event_decode_error_report": EVENT_DECODE_ERROR_REPORT,
        "occupancy_sliding_batch": OCCUPANCY_SLIDING_BATCH,
        "occupancy_stream": OCCUPANCY_SLIDING_BATCH,
        "occupancy_upsert_sink": OCCUPANCY_SLIDING_BATCH,
        "occupancy_tumbling_stream": OCCUPANCY_TUMBLING,
        "occupancy_by_minute_export": OCCUPANCY_BY_MINUTE_EXPORT,
        "utilization_by_space": UTILIZATION_BY_SPACE,
        "hourly_utilization_by_zone": HOURLY_UTILIZATION_BY_ZONE,
        "zone_timeseries": ZONE_TIMESERIES,
        "space_summary": SPACE_SUMMARY,
        "running_zone_headcount": RUNNING_ZONE_HEADCOUNT,
        "zone_capacity_utilization": ZONE_CAPACITY_UTILIZATION,
        "locate_workplace_events": LOCATE_WORKPLACE_EVENTS,
        "event_location_mismatches": EVENT_LOCATION_MISMATCHES,
        "late_event_audit": LATE_EVENT_AUDIT,
        "deduplicated_workplace_events": DEDUPLICATED_WORKPLACE_EVENTS,
        "workplace_visit_sessions": WORKPLACE_VISIT_SESSIONS,
        "client_daily_activity": CLIENT_DAILY_ACTIVITY,
        "run_kpis": RUN_KPIS,
        "booking_no_shows": BOOKING_NO_SHOWS,
        "booking_csv_ingestion": BOOKING_CSV_INGESTION,
        "booking_event_ingestion": BOOKING_EVENT_INGESTION,
        "bronze_backfill": BRONZE_BACKFILL,
        "feature_store_daily_quality": FEATURE_STORE_DAILY_QUALITY,
        "feature_drift_by_segment": FEATURE_DRIFT_BY_SEGMENT,
        "latest_features": LATEST_FEATURES,
        "feature_materialization": FEATURE_MATERIALIZATION,
        "feature_view_projection": FEATURE_VIEW_PROJECTION,
        "point_in_time_join": POINT_IN_TIME_JOIN,
        "bronze_retention_split": BRONZE_RETENTION_SPLIT,
        "feature_contract_check": FEATURE_CONTRACT_CHECK,
        "zone_peak_hours": ZONE_PEAK_HOURS,
        "booked_vs_actual_occupancy": BOOKED_VS_ACTUAL_OCCUPANCY,
        "online_feature_change_feed": ONLINE_FEATURE_CHANGE_FEED,
    }
