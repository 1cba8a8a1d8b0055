"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one SELECT over the platform tables registered as views under
their own names (``sensor``, ``sensor_command``, ``stream_request``,
``broker_message``, ``kafka_record``, ``data_request``).  The statements are
written independently of the Spark jobs: filter matching uses a regular
expression built from the filter, and ordered logic uses plain window
functions over whole partitions.  They serve as test oracles at small scale.

Jobs whose answer needs Protobuf decoding, sketches, streaming or files are
tested in other ways and have no entry here.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared pieces

_MESSAGES = """
messages AS (
  SELECT seq, any_value(ts) AS ts, any_value(topic) AS topic, any_value(payload) AS payload,
         any_value(qos) AS qos, any_value(retain) AS retain
  FROM broker_message GROUP BY seq
)"""

_LIVE = """
live AS (
  SELECT id AS sensor_id, sensor_name, sensor_type, sensor_eqp_id AS eqp_id, sensor_topic AS topic
  FROM sensor WHERE sensor_delete_yn = 'Y'
)"""

# A filter is unusable when empty, when '+' or '#' share a level with other
# characters, or when '#' is not the last level.
_BAD_FILTER = """(
  {t} = ''
  OR len(list_filter(string_split({t}, '/'), lambda x: (x LIKE '%+%' OR x LIKE '%#%') AND x NOT IN ('+', '#'))) > 0
  OR len(list_filter(string_split({t}, '/')[1:-2], lambda x: x = '#')) > 0
)"""

# Filter -> anchored regular expression: '+' is one level, a final '#' the rest.
_MATCH = """(
  regexp_full_match({t},
    regexp_replace(regexp_replace(
      array_to_string(list_transform(string_split({f}, '/'),
        lambda x: CASE x WHEN '+' THEN '[^/]*' WHEN '#' THEN '#' ELSE regexp_escape(x) END), '/'),
      '/#$', '(/.*)?'), '^#$', '.*'))
  AND NOT (left({f}, 1) IN ('+', '#') AND left({t}, 1) = '$')
)"""

_PARSED = r"""
req AS (SELECT * FROM stream_request),
tok AS (
  SELECT r.seq, r.ts, r.action, t.pos, trim(t.tok, ' ' || chr(9)) AS tok
  FROM req r,
  LATERAL (SELECT unnest(string_split(r.sensor_ids, ',')) AS tok,
                  unnest(generate_series(1, len(string_split(r.sensor_ids, ',')))) AS pos) t
  WHERE r.sensor_ids IS NOT NULL
),
bad_req AS (
  SELECT DISTINCT seq FROM tok
  WHERE NOT regexp_full_match(tok, '[+-]?[0-9]+') OR TRY_CAST(tok AS BIGINT) IS NULL
),
parsed AS (
  SELECT seq, ts, action, pos, CAST(tok AS BIGINT) AS sensor_id, 'ok' AS status
  FROM tok WHERE seq NOT IN (SELECT seq FROM bad_req)
  UNION ALL
  SELECT r.seq, r.ts, r.action, 0, NULL, 'malformed' FROM req r WHERE r.seq IN (SELECT seq FROM bad_req)
)"""

_RESOLVED = (
    _PARSED
    + ","
    + _LIVE
    + """,
joined AS (
  SELECT p.seq, p.ts, p.action, p.pos, p.sensor_id, l.topic AS ltopic,
         CASE WHEN l.topic IS NULL THEN 'not_found'
              WHEN """
    + _BAD_FILTER.format(t="l.topic")
    + """ THEN 'bad_filter' ELSE 'ok' END AS own
  FROM parsed p LEFT JOIN live l ON p.sensor_id = l.sensor_id
  WHERE p.status = 'ok'
),
resolved AS (
  SELECT seq, ts, action, pos, sensor_id,
         CASE WHEN fail IS NOT NULL AND pos > fail THEN 'skipped' ELSE own END AS status,
         CASE WHEN (fail IS NULL OR pos <= fail) AND own = 'ok' THEN ltopic END AS topic
  FROM (SELECT *, min(CASE WHEN own <> 'ok' THEN pos END) OVER (PARTITION BY seq) AS fail FROM joined)
)"""
)

_INTERVALS = (
    _RESOLVED
    + """,
ev AS (
  SELECT topic AS topic_filter, action, seq, ts, pos,
         lag(action) OVER (PARTITION BY topic ORDER BY ts, seq, pos) AS prev
  FROM resolved WHERE status = 'ok'
),
chg AS (SELECT * FROM ev WHERE action <> coalesce(prev, 'unsubscribe')),
paired AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(seq) OVER w AS next_seq
  FROM chg WINDOW w AS (PARTITION BY topic_filter ORDER BY ts, seq, pos)
),
intervals AS (
  SELECT topic_filter, seq AS open_seq, ts AS start_ts, next_ts AS end_ts, next_seq AS close_seq
  FROM paired WHERE action = 'subscribe'
)"""
)

_DELIVERIES = (
    _INTERVALS
    + ","
    + _MESSAGES
    + """,
deliveries AS (
  SELECT i.topic_filter, m.seq, m.ts, m.topic, try(decode(m.payload)) AS text
  FROM messages m JOIN intervals i
    ON m.ts >= i.start_ts AND (i.end_ts IS NULL OR m.ts < i.end_ts)
   AND """
    + _MATCH.format(f="i.topic_filter", t="m.topic")
    + """
  WHERE try(decode(m.payload)) IS NOT NULL
)"""
)

_DRAINED = (
    _DELIVERIES
    + """,
opened AS (SELECT topic_filter, min(start_ts) + INTERVAL 5 SECOND AS ready FROM intervals GROUP BY topic_filter),
timed AS (
  SELECT d.topic_filter, d.seq, d.ts, greatest(d.ts, o.ready) AS t, o.ready
  FROM deliveries d JOIN opened o USING (topic_filter)
),
gapped AS (
  SELECT *, t - coalesce(lag(t) OVER (PARTITION BY topic_filter ORDER BY ts, seq), ready) > INTERVAL 1 SECOND AS fails
  FROM timed
),
drained AS (
  SELECT topic_filter, seq, ts,
         CASE WHEN bool_or(fails) OVER (PARTITION BY topic_filter ORDER BY ts, seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              THEN NULL ELSE t END AS delivered_ts
  FROM gapped
)"""
)

_BACKLOG = (
    _DRAINED
    + """,
events AS (
  SELECT topic_filter, ts AS evt_at, 0 AS kind, seq, 1 AS d FROM drained
  UNION ALL
  SELECT topic_filter, delivered_ts, 1, seq, -1 FROM drained WHERE delivered_ts IS NOT NULL
),
depths AS (
  SELECT topic_filter, seq, evt_at AS ts,
         CAST(sum(d) OVER (PARTITION BY topic_filter ORDER BY evt_at, kind, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS depth, kind
  FROM events
)"""
)


def _with(body: str, select: str) -> str:
    """``WITH body select``; a select starting with a comma adds more common table expressions."""
    tail = select.strip()
    return f"WITH {body.strip()}{'' if tail.startswith(',') else chr(10)}{tail}\n"


# ---------------------------------------------------------------- registry

REGISTRY_LOAD = """
SELECT id AS sensor_id, sensor_name, sensor_type, sensor_eqp_id AS eqp_id, sensor_topic AS topic,
       sensor_delete_yn = 'Y' AS active
FROM sensor
"""

REGISTRY_LIST_LIVE = _with(_LIVE, "SELECT sensor_id, sensor_name, sensor_type, topic, eqp_id FROM live")

TOPIC_MISMATCH_AUDIT = """
SELECT id AS sensor_id, sensor_topic AS stored_topic, sensor_type || '/' || sensor_eqp_id AS derived_topic,
       sensor_delete_yn = 'Y' AS active
FROM sensor WHERE sensor_topic IS DISTINCT FROM sensor_type || '/' || sensor_eqp_id
"""

SHARED_TOPICS = _with(
    _LIVE,
    """SELECT topic, count(*) AS n_sensors, list_sort(list(sensor_id)) AS sensor_ids
    FROM live GROUP BY topic HAVING count(*) >= 2""",
)

WILDCARD_SENSORS = _with(
    _LIVE,
    f"""SELECT sensor_id, topic,
           CASE WHEN {_BAD_FILTER.format(t="topic")} THEN 'bad_filter' ELSE 'wildcard' END AS kind
    FROM live
    WHERE {_BAD_FILTER.format(t="topic")}
       OR len(list_filter(string_split(topic, '/'), lambda x: x IN ('+', '#'))) > 0""",
)

LIVE_SENSORS_BY_TYPE = """
SELECT sensor_type, count(*) FILTER (WHERE sensor_delete_yn = 'Y') AS live,
       count(*) FILTER (WHERE sensor_delete_yn <> 'Y') AS deleted,
       count(DISTINCT CASE WHEN sensor_delete_yn = 'Y' THEN sensor_topic END) AS topics
FROM sensor GROUP BY sensor_type
"""

REGISTRY_DELETE_SENSORS = """
SELECT id AS sensor_id, sensor_name, sensor_type, sensor_eqp_id AS eqp_id, sensor_topic AS topic,
       sensor_delete_yn = 'Y' AND id NOT IN (
         SELECT sensor_id FROM sensor_command WHERE op = 'delete' AND sensor_id IS NOT NULL) AS active
FROM sensor
"""

_VALID_COMMANDS = """
cmds AS (SELECT DISTINCT * FROM sensor_command),
checked AS (
  SELECT *,
    CASE WHEN op NOT IN ('create', 'update', 'delete') OR op IS NULL THEN 'bad_op'
         WHEN (op IN ('create', 'update') AND (sensor_name IS NULL OR sensor_type IS NULL OR sensor_eqp_id IS NULL))
           OR (op IN ('update', 'delete') AND sensor_id IS NULL) THEN 'missing_field'
         WHEN op IN ('create', 'update') AND (length(sensor_name) > 255 OR length(sensor_type) > 255
           OR length(sensor_eqp_id) > 255 OR length(sensor_type) + 1 + length(sensor_eqp_id) > 255) THEN 'too_long'
         ELSE 'ok' END AS status
  FROM cmds
)"""

COMMAND_VALIDATION = _with(_VALID_COMMANDS, "SELECT seq, op, status FROM checked")

REGISTRY_CREATE_SENSORS = _with(
    _VALID_COMMANDS,
    """SELECT seq, (SELECT max(id) FROM sensor) + row_number() OVER (ORDER BY ts, seq) AS sensor_id,
           sensor_name, sensor_type, sensor_eqp_id AS eqp_id, sensor_type || '/' || sensor_eqp_id AS topic
    FROM checked WHERE op = 'create' AND status = 'ok'""",
)

REGISTRY_UPDATE_SENSORS = _with(
    _VALID_COMMANDS + "," + _LIVE,
    """SELECT sensor_id, sensor_name, sensor_type, eqp_id, sensor_type || '/' || eqp_id AS topic FROM (
      SELECT c.sensor_id, c.sensor_name, c.sensor_type, c.sensor_eqp_id AS eqp_id,
             row_number() OVER (PARTITION BY c.sensor_id ORDER BY c.ts DESC, c.seq DESC) AS rn
      FROM checked c JOIN live l ON c.sensor_id = l.sensor_id
      WHERE c.op = 'update' AND c.status = 'ok') WHERE rn = 1""",
)

# Ordered application stated with windows: a row is born at its create (or
# before everything, for snapshot rows); the first delete after birth kills it.
_APPLIED = (
    _VALID_COMMANDS
    + """,
created AS (
  SELECT seq, ts, (SELECT max(id) FROM sensor) + row_number() OVER (ORDER BY ts, seq) AS sensor_id,
         sensor_name, sensor_type, sensor_eqp_id
  FROM checked WHERE op = 'create' AND status = 'ok'
),
births AS (
  SELECT id AS sensor_id, sensor_delete_yn = 'Y' AS alive, NULL::TIMESTAMPTZ AS bts, NULL::BIGINT AS bseq FROM sensor
  UNION ALL SELECT sensor_id, true, ts, seq FROM created
),
edits AS (
  SELECT c.*, coalesce(b.alive, false)
           AND (b.bts IS NULL OR (c.ts, c.seq) > (b.bts, b.bseq)) AS eligible
  FROM checked c LEFT JOIN births b ON c.sensor_id = b.sensor_id
  WHERE c.op IN ('update', 'delete') AND c.status = 'ok'
),
marked AS (
  SELECT *, eligible AND coalesce(bool_or(eligible AND op = 'delete') OVER (
              PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) = false
           AS ok
  FROM edits
)"""
)

REGISTRY_COMMAND_STATUS = _with(
    _APPLIED,
    """SELECT seq, op, status, CASE WHEN op <> 'create' THEN sensor_id END AS sensor_id, NULL AS topic
    FROM checked WHERE status <> 'ok'
    UNION ALL SELECT seq, 'create', 'ok', sensor_id, sensor_type || '/' || sensor_eqp_id FROM created
    UNION ALL SELECT seq, op, CASE WHEN ok THEN 'ok' ELSE 'not_found' END, sensor_id,
                     CASE WHEN ok AND op = 'update' THEN sensor_type || '/' || sensor_eqp_id END
    FROM marked""",
)

REGISTRY_APPLY_COMMANDS = _with(
    _APPLIED,
    """, base AS (
      SELECT id AS sensor_id, sensor_name, sensor_type, sensor_eqp_id AS eqp_id, sensor_topic AS topic,
             sensor_delete_yn = 'Y' AS active FROM sensor
      UNION ALL SELECT sensor_id, sensor_name, sensor_type, sensor_eqp_id, sensor_type || '/' || sensor_eqp_id, true
      FROM created
    ),
    last_upd AS (
      SELECT * FROM (SELECT sensor_id, sensor_name, sensor_type, sensor_eqp_id,
                            row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq DESC) AS rn
                     FROM marked WHERE ok AND op = 'update') WHERE rn = 1
    ),
    dead AS (SELECT DISTINCT sensor_id FROM marked WHERE ok AND op = 'delete')
    SELECT b.sensor_id,
           coalesce(u.sensor_name, b.sensor_name) AS sensor_name,
           coalesce(u.sensor_type, b.sensor_type) AS sensor_type,
           coalesce(u.sensor_eqp_id, b.eqp_id) AS eqp_id,
           CASE WHEN u.sensor_id IS NOT NULL THEN u.sensor_type || '/' || u.sensor_eqp_id ELSE b.topic END AS topic,
           b.active AND d.sensor_id IS NULL AS active
    FROM base b LEFT JOIN last_upd u USING (sensor_id) LEFT JOIN dead d USING (sensor_id)""",
)

# ---------------------------------------------------------------- subscriptions

PARSE_SENSOR_IDS = _with(_PARSED, "SELECT seq, pos, sensor_id, status FROM parsed")

RESOLVE_REQUESTS = _with(_RESOLVED, "SELECT seq, pos, action, sensor_id, topic, status FROM resolved")

REGISTRY_READ_BY_ID = _with(
    _PARSED + "," + _LIVE,
    """SELECT p.sensor_id, l.sensor_id IS NOT NULL AS found, l.sensor_name, l.sensor_type, l.topic, l.eqp_id
    FROM (SELECT DISTINCT sensor_id FROM parsed WHERE status = 'ok') p LEFT JOIN live l USING (sensor_id)""",
)

SUBSCRIPTION_INTERVALS = _with(
    _INTERVALS, "SELECT topic_filter, open_seq, start_ts, end_ts, close_seq FROM intervals"
)

ACTIVE_SUBSCRIPTIONS = _with(
    _INTERVALS,
    """SELECT topic_filter, start_ts AS since FROM intervals
    WHERE start_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
      AND (end_ts IS NULL OR TIMESTAMPTZ '2026-03-16 00:00:00+00' < end_ts)""",
)

DISCONNECT_STREAMS = _with(
    _INTERVALS,
    "SELECT close_seq AS seq, topic_filter, start_ts FROM intervals WHERE close_seq IS NOT NULL",
)

SUBSCRIPTION_CONCURRENCY = _with(
    _INTERVALS,
    """, hours AS (
      SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-03-31 23:00:00+00',
                                    INTERVAL 1 HOUR)) AS hour
    )
    SELECT h.hour,
      (SELECT count(*) FROM intervals i WHERE i.start_ts <= h.hour AND (i.end_ts IS NULL OR i.end_ts > h.hour)) AS open_at_start,
      (SELECT count(*) FROM intervals i WHERE i.start_ts >= h.hour AND i.start_ts < h.hour + INTERVAL 1 HOUR) AS opened,
      (SELECT count(*) FROM intervals i WHERE i.end_ts >= h.hour AND i.end_ts < h.hour + INTERVAL 1 HOUR) AS closed
    FROM hours h""",
)

REQUEST_OUTCOMES = _with(
    _RESOLVED,
    """SELECT r.seq, r.action,
           CASE WHEN r.sensor_ids IS NULL THEN 'absent'
                WHEN r.seq IN (SELECT seq FROM bad_req) THEN 'malformed'
                WHEN coalesce(c.n_ok, 0) = coalesce(c.n_ids, 0) THEN 'ok' ELSE 'partial' END AS status,
           coalesce(c.n_ids, 0) AS n_ids, coalesce(c.n_ok, 0) AS n_ok, coalesce(c.n_not_found, 0) AS n_not_found,
           coalesce(c.n_bad_filter, 0) AS n_bad_filter, coalesce(c.n_skipped, 0) AS n_skipped
    FROM req r LEFT JOIN (
      SELECT seq, count(*) AS n_ids, count(*) FILTER (WHERE status = 'ok') AS n_ok,
             count(*) FILTER (WHERE status = 'not_found') AS n_not_found,
             count(*) FILTER (WHERE status = 'bad_filter') AS n_bad_filter,
             count(*) FILTER (WHERE status = 'skipped') AS n_skipped
      FROM resolved GROUP BY seq) c USING (seq)""",
)

# ---------------------------------------------------------------- routing and delivery

ROUTE_MESSAGES = _with(
    _INTERVALS + "," + _MESSAGES,
    f"""SELECT i.topic_filter, m.seq, m.ts, m.topic,
           len(list_filter(string_split(i.topic_filter, '/'), lambda x: x IN ('+', '#'))) > 0 AS by_wildcard
    FROM messages m JOIN intervals i
      ON m.ts >= i.start_ts AND (i.end_ts IS NULL OR m.ts < i.end_ts)
     AND {_MATCH.format(f="i.topic_filter", t="m.topic")}""",
)

INTERVAL_TRAFFIC = _with(
    _INTERVALS + "," + _MESSAGES,
    f"""SELECT i.topic_filter, i.open_seq, count(m.seq) AS messages,
           coalesce(sum(octet_length(m.payload)), 0) AS payload_bytes
    FROM intervals i LEFT JOIN messages m
      ON m.ts >= i.start_ts AND (i.end_ts IS NULL OR m.ts < i.end_ts)
     AND {_MATCH.format(f="i.topic_filter", t="m.topic")}
    GROUP BY i.topic_filter, i.open_seq""",
)

DRAIN_UNTIL_IDLE = _with(_DRAINED, "SELECT topic_filter, seq, ts, delivered_ts FROM drained")

DELIVERY_DELAY = _with(
    _DRAINED,
    """SELECT topic_filter, count(*) AS enqueued, count(delivered_ts) AS delivered,
           avg(epoch_us(delivered_ts) - epoch_us(ts)) / 1e6 AS avg_wait_s,
           max(epoch_us(delivered_ts) - epoch_us(ts)) / 1e6 AS max_wait_s
    FROM drained GROUP BY topic_filter""",
)

BACKLOG_DEPTH = _with(_BACKLOG, "SELECT topic_filter, seq, ts, depth FROM depths WHERE kind = 0")

BACKLOG_PEAK = _with(
    _BACKLOG,
    """SELECT topic_filter, max_depth, at_ts, at_seq FROM (
      SELECT topic_filter, depth AS max_depth, ts AS at_ts, seq AS at_seq,
             row_number() OVER (PARTITION BY topic_filter ORDER BY depth DESC, ts, seq) AS rn
      FROM depths WHERE kind = 0) WHERE rn = 1""",
)

IDLE_SESSIONS = _with(
    _DELIVERIES,
    """, starts AS (
      SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 1 SECOND THEN 1 ELSE 0 END AS s
      FROM deliveries WINDOW w AS (PARTITION BY topic_filter ORDER BY ts, seq)
    ), numbered AS (
      SELECT *, sum(s) OVER (PARTITION BY topic_filter ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
      FROM starts
    )
    SELECT topic_filter, min(ts) AS start_ts, max(ts) + INTERVAL 1 SECOND AS end_ts, count(*) AS n,
           list(text ORDER BY ts, seq) AS texts
    FROM numbered GROUP BY topic_filter, burst""",
)

PERIODIC_BATCHES = _with(
    _DELIVERIES,
    """SELECT topic_filter, to_timestamp((epoch_us(ts) // 5000000) * 5) AS window_start, count(*) AS n,
           list(text ORDER BY ts, seq) AS texts
    FROM deliveries GROUP BY topic_filter, epoch_us(ts) // 5000000""",
)

MERGE_FEEDS = _with(
    _DELIVERIES,
    """SELECT row_number() OVER (ORDER BY ts, seq, topic_filter) AS feed_pos, topic_filter, seq, ts, text
    FROM deliveries""",
)

TOPIC_FILTER_MATCHES = _with(
    _LIVE + "," + _MESSAGES,
    f""", filters AS (SELECT DISTINCT topic AS topic_filter FROM live WHERE NOT {_BAD_FILTER.format(t="topic")}),
    topics AS (SELECT topic, count(*) AS messages FROM messages GROUP BY topic)
    SELECT f.topic_filter, t.topic, t.messages FROM filters f JOIN topics t
      ON {_MATCH.format(f="f.topic_filter", t="t.topic")}""",
)

UNREGISTERED_TOPICS = _with(
    _LIVE + "," + _MESSAGES,
    f""", filters AS (SELECT DISTINCT topic AS topic_filter FROM live WHERE NOT {_BAD_FILTER.format(t="topic")}),
    topics AS (SELECT topic, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts FROM messages GROUP BY topic)
    SELECT t.topic, t.messages, t.first_ts, t.last_ts FROM topics t
    WHERE NOT EXISTS (SELECT 1 FROM filters f WHERE {_MATCH.format(f="f.topic_filter", t="t.topic")})""",
)

SENSOR_MESSAGES_FOR_IDS = _with(
    _LIVE + "," + _MESSAGES,
    f""", ids AS (
      SELECT pos, CAST(trim(tok, ' ' || chr(9)) AS BIGINT) AS sensor_id
      FROM (SELECT unnest(string_split('1, 3, 4, 9', ',')) AS tok, unnest(generate_series(1, 4)) AS pos)
    ),
    res AS (
      SELECT i.pos, i.sensor_id, l.topic,
             CASE WHEN l.topic IS NULL OR {_BAD_FILTER.format(t="l.topic")} THEN 1 ELSE 0 END AS bad
      FROM ids i LEFT JOIN live l USING (sensor_id)
    ),
    ok AS (
      SELECT sensor_id, topic FROM res
      WHERE pos < coalesce((SELECT min(pos) FROM res WHERE bad = 1), 1000000)
    )
    SELECT DISTINCT o.sensor_id, m.seq, m.ts, try(decode(m.payload)) AS text
    FROM ok o JOIN messages m ON {_MATCH.format(f="o.topic", t="m.topic")}
    WHERE try(decode(m.payload)) IS NOT NULL""",
)

# ---------------------------------------------------------------- traffic

DECODE_TEXT = _with(
    _MESSAGES,
    """SELECT seq, CASE WHEN try(decode(payload)) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status,
           try(decode(payload)) AS text FROM messages""",
)

MESSAGE_LOG = _with(
    _MESSAGES,
    """SELECT seq, ts, topic, qos, retain,
           CASE WHEN try(decode(payload)) IS NULL THEN 'bad_utf8' ELSE 'ok' END AS status,
           try(decode(payload)) AS text FROM messages""",
)

TOPIC_HOURLY_COUNTS = _with(
    _MESSAGES,
    """SELECT topic, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*) AS messages,
           sum(coalesce(octet_length(payload), 0)) AS payload_bytes, count(*) FILTER (WHERE retain) AS retained
    FROM messages GROUP BY topic, epoch_us(ts) // 3600000000""",
)

TOP_TOPICS = _with(
    _MESSAGES,
    """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, topic) AS INTEGER) AS rank, topic, count(*) AS messages
    FROM messages GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 10""",
)

DUPLICATE_MESSAGES = """
SELECT seq, any_value(topic) AS topic, count(*) AS copies FROM broker_message GROUP BY seq HAVING count(*) > 1
"""

LATE_ARRIVALS = _with(
    _MESSAGES,
    """, seen AS (
      SELECT topic, ts, max(ts) OVER (PARTITION BY topic ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM messages
    )
    SELECT topic, count(*) AS messages, count(*) FILTER (WHERE prior > ts) AS late,
           coalesce(max(epoch_us(prior) - epoch_us(ts)) FILTER (WHERE prior > ts) / 1e6, 0.0) AS max_lateness_s
    FROM seen GROUP BY topic""",
)

RETAINED_SNAPSHOT = _with(
    _MESSAGES,
    """SELECT topic, seq, ts, payload FROM (
      SELECT *, row_number() OVER (PARTITION BY topic ORDER BY ts DESC, seq DESC) AS rn FROM messages WHERE retain)
    WHERE rn = 1 AND octet_length(payload) > 0""",
)

READING_GAPS = _with(
    _MESSAGES,
    """SELECT topic, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1e6 AS gap_s FROM (
      SELECT topic, ts, lag(ts) OVER (PARTITION BY topic ORDER BY ts, seq) AS prev FROM messages)
    WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > 3600000000""",
)

SENSOR_LAST_SEEN = _with(
    _LIVE + "," + _MESSAGES,
    """SELECT l.sensor_id, l.topic, count(m.seq) AS messages, min(m.ts) AS first_ts, max(m.ts) AS last_ts
    FROM live l LEFT JOIN messages m ON m.topic = l.topic GROUP BY l.sensor_id, l.topic""",
)

SILENT_SENSORS = _with(
    _LIVE + "," + _MESSAGES,
    """SELECT l.sensor_id, l.topic, max(m.ts) AS last_ts
    FROM live l LEFT JOIN messages m ON m.topic = l.topic GROUP BY l.sensor_id, l.topic
    HAVING count(*) FILTER (WHERE m.ts >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
                              AND m.ts < TIMESTAMPTZ '2026-04-01 00:00:00+00') = 0""",
)

DELETED_SENSOR_TRAFFIC = _with(
    _MESSAGES,
    """SELECT o.topic, count(*) AS messages, max(m.ts) AS last_ts, any_value(o.ids) AS sensor_ids
    FROM (SELECT sensor_topic AS topic, list_sort(list(id)) AS ids FROM sensor GROUP BY sensor_topic
          HAVING count(*) FILTER (WHERE sensor_delete_yn = 'Y') = 0) o
    JOIN messages m ON m.topic = o.topic GROUP BY o.topic""",
)

ENRICH_MESSAGES = _with(
    _LIVE + "," + _MESSAGES,
    "SELECT m.seq, m.ts, l.sensor_id, l.sensor_type, l.eqp_id FROM messages m JOIN live l ON m.topic = l.topic",
)

MESSAGES_BY_DATE = _with(
    _MESSAGES,
    """SELECT CAST(make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS DATE) AS day,
           count(*) AS messages, min(seq) AS min_seq, max(seq) AS max_seq, count(DISTINCT topic) AS topics
    FROM messages GROUP BY epoch_us(ts) // 86400000000""",
)

KAFKA_OFFSET_GAPS = """
SELECT partition, min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM kafka_record GROUP BY partition
"""

INGEST_KAFKA = """
SELECT partition, "offset", ts, topic, payload FROM (
  SELECT partition, "offset", timestamp AS ts, try(decode(key)) AS topic, value AS payload,
         row_number() OVER (PARTITION BY key, value, timestamp ORDER BY partition, "offset") AS rn
  FROM kafka_record WHERE key IS NOT NULL AND try(decode(key)) IS NOT NULL)
WHERE rn = 1
"""

# ---------------------------------------------------------------- usage reports

FILTER_FANOUT_DAILY = _with(
    _INTERVALS + "," + _MESSAGES,
    f"""SELECT i.topic_filter, CAST(make_timestamp((epoch_us(m.ts) // 86400000000) * 86400000000) AS DATE) AS day,
           count(*) AS messages, count(DISTINCT m.topic) AS topics
    FROM messages m JOIN intervals i
      ON m.ts >= i.start_ts AND (i.end_ts IS NULL OR m.ts < i.end_ts)
     AND {_MATCH.format(f="i.topic_filter", t="m.topic")}
    GROUP BY i.topic_filter, epoch_us(m.ts) // 86400000000""",
)

SENSOR_UPTIME_HOURLY = _with(
    _LIVE,
    """SELECT l.sensor_id, l.topic, count(h.hour) AS hours_with_traffic, count(h.hour) / 720.0 AS uptime
    FROM live l LEFT JOIN (
      SELECT DISTINCT topic, epoch_us(ts) // 3600000000 AS hour FROM broker_message
      WHERE ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00') h
    ON h.topic = l.topic GROUP BY l.sensor_id, l.topic""",
)

SUBSCRIPTION_DUPLICATE_TRAFFIC = _with(
    _INTERVALS + "," + _MESSAGES,
    f""", routed AS (
      SELECT DISTINCT i.topic_filter, m.seq, m.topic,
             i.topic_filter LIKE '%+%' OR i.topic_filter LIKE '%#%' AS wild
      FROM messages m JOIN intervals i
        ON m.ts >= i.start_ts AND (i.end_ts IS NULL OR m.ts < i.end_ts)
       AND {_MATCH.format(f="i.topic_filter", t="m.topic")}
    ), per_message AS (
      SELECT topic, seq, count(*) AS filters, count(*) FILTER (WHERE wild) AS wild_filters
      FROM routed GROUP BY topic, seq
    )
    SELECT topic, count(*) AS routed_messages, count(*) FILTER (WHERE filters > 1) AS multi_filter_messages,
           sum(filters) AS deliveries, sum(wild_filters) AS wildcard_deliveries, max(filters) AS max_filters
    FROM per_message GROUP BY topic""",
)
