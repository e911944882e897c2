"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a plain, naive statement of one job's result over views named
after the lake's tables (geo_events, event_delta, event_clients, geo_cities, city_changes):
nearest towns by measuring every town, pairs by comparing all pairs, runs by
window functions over whole users.  The tests run both and compare, so the
Spark plans (grid index, cube join, blocked sequences) are checked against
an independent formulation.
"""


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    a = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


_LOCATED = "(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))"

# Deduplicated events: a row of each event_id's latest landing.
_EV = """ev AS (
  SELECT * FROM geo_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)"""

# Every located event with its nearest town (all towns measured).
_NEAREST = f"""near AS (
  SELECT e.event_id, c.city, c.timezone AS city_timezone,
         {_hav('e.latitude', 'e.longitude', 'c.latitude', 'c.longitude')} AS d
  FROM ev e, geo_cities c
  WHERE {_LOCATED.replace('latitude', 'e.latitude').replace('longitude', 'e.longitude')}
  QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY d, c.city) = 1
)"""

# Track: located events in their nearest town, with run numbers per user.
_TRACK = """trk AS (
  SELECT e.user_id, e.event_id, e.time_utc, e.timezone, n.city, n.city_timezone
  FROM ev e JOIN near n USING (event_id)
),
runs AS (
  SELECT *, lag(city) OVER w AS prev_city, lag(time_utc) OVER w AS prev_time,
         row_number() OVER w AS rn
  FROM trk WINDOW w AS (PARTITION BY user_id ORDER BY time_utc, event_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_city IS NULL OR prev_city <> city THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY time_utc, event_id ROWS UNBOUNDED PRECEDING) AS stay_no
  FROM runs
),
st AS (
  SELECT user_id, stay_no, city, min(time_utc) AS arrived_at, max(time_utc) AS last_at, count(*) AS events
  FROM numbered GROUP BY user_id, stay_no, city
),
stays AS (
  SELECT s.user_id, s.stay_no, s.city, s.arrived_at,
         coalesce(n.arrived_at, s.last_at) AS ended_at,
         (epoch_us(coalesce(n.arrived_at, s.last_at)) - epoch_us(s.arrived_at)) AS len_us,
         n.arrived_at IS NULL AS is_open, s.events
  FROM st s LEFT JOIN st n ON n.user_id = s.user_id AND n.stay_no = s.stay_no + 1
)"""

_PROFILE_TAIL = """homes AS (
  SELECT user_id, arg_max(city, stay_no) AS home_city
  FROM stays WHERE len_us >= 27 * 86400000000 {open_rule} GROUP BY user_id
),
fv AS (
  SELECT user_id, city, min(time_utc) AS t, min_by(event_id, (time_utc, event_id)) AS e
  FROM trk GROUP BY user_id, city
),
trav AS (
  SELECT user_id, count(*)::BIGINT AS travel_count,
         array_to_string(list(city ORDER BY t, e), '|') AS travel_array
  FROM fv GROUP BY user_id
),
last AS (
  SELECT user_id, arg_max(city, (time_utc, event_id)) AS act_city,
         arg_max(time_utc, (time_utc, event_id)) AS t,
         arg_max(coalesce(timezone, city_timezone), (time_utc, event_id)) AS tz
  FROM trk GROUP BY user_id
)
SELECT l.user_id, l.act_city, h.home_city, v.travel_count, v.travel_array,
       CASE WHEN l.tz IS NULL THEN NULL ELSE timezone(l.tz, timezone('UTC', l.t)) END AS local_time
FROM last l LEFT JOIN homes h USING (user_id) LEFT JOIN trav v USING (user_id)"""

EVENT_NEAREST_TOWN = f"""WITH {_EV}, {_NEAREST}
SELECT e.event_id, e.user_id, e.time_utc, n.city, round(n.d, 6) AS distance_km
FROM ev e LEFT JOIN near n USING (event_id)"""

EVENT_BOX_MATCHES = f"""WITH {_EV}
SELECT e.event_id, c.city,
       round({_hav('e.latitude', 'e.longitude', 'c.latitude', 'c.longitude')}, 6) AS distance_km
FROM ev e LEFT JOIN geo_cities c
  ON abs(e.latitude - c.latitude) < 1e-2 AND abs(e.longitude - c.longitude) < 1e-2
  AND {_LOCATED.replace('latitude', 'e.latitude').replace('longitude', 'e.longitude')}"""

BOX_COUNT_HISTOGRAM = f"""WITH {_EV},
per AS (
  SELECT e.event_id, count(c.city)::INTEGER AS boxes
  FROM ev e LEFT JOIN geo_cities c
    ON abs(e.latitude - c.latitude) < 1e-2 AND abs(e.longitude - c.longitude) < 1e-2
  WHERE {_LOCATED.replace('latitude', 'e.latitude').replace('longitude', 'e.longitude')}
  GROUP BY e.event_id
)
SELECT boxes, count(*)::BIGINT AS events FROM per GROUP BY boxes"""

AS_OF_POSITION_FILL = f"""WITH {_EV},
x AS (
  SELECT event_id, user_id, time_utc, latitude, longitude, {_LOCATED} AS loc FROM ev
),
y AS (
  SELECT *,
    last_value(CASE WHEN loc THEN latitude END IGNORE NULLS) OVER w AS blat,
    last_value(CASE WHEN loc THEN longitude END IGNORE NULLS) OVER w AS blon,
    first_value(CASE WHEN loc THEN latitude END IGNORE NULLS) OVER a AS flat,
    first_value(CASE WHEN loc THEN longitude END IGNORE NULLS) OVER a AS flon
  FROM x
  WINDOW w AS (PARTITION BY user_id ORDER BY time_utc, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY user_id ORDER BY time_utc, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT event_id, user_id,
  CASE WHEN loc THEN latitude ELSE coalesce(blat, flat) END AS latitude,
  CASE WHEN loc THEN longitude ELSE coalesce(blon, flon) END AS longitude,
  (NOT loc AND coalesce(blat, flat) IS NOT NULL) AS filled
FROM y"""

EVENT_WALL_CLOCK = f"""WITH {_EV}
SELECT event_id, time_utc, timezone,
  CASE WHEN timezone IS NULL THEN NULL ELSE timezone(timezone, timezone('UTC', time_utc)) END AS local_time
FROM ev"""

OVERLAPPING_TOWN_BOXES = f"""SELECT a.city AS city_left, b.city AS city_right,
  round({_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}, 6) AS distance_km
FROM geo_cities a, geo_cities b
WHERE a.city < b.city AND abs(a.latitude - b.latitude) < 2e-2 AND abs(a.longitude - b.longitude) < 2e-2"""

USER_PROFILE = f"""WITH {_EV}, {_NEAREST}, {_TRACK}, {_PROFILE_TAIL.format(open_rule='')}"""

USER_PROFILE_COMPLETED_STAYS = f"""WITH {_EV}, {_NEAREST}, {_TRACK}, {_PROFILE_TAIL.format(open_rule='AND NOT is_open')}"""

_BOX_NEAREST = f"""near AS (
  SELECT e.event_id, c.city, c.timezone AS city_timezone,
         {_hav('e.latitude', 'e.longitude', 'c.latitude', 'c.longitude')} AS d
  FROM ev e, geo_cities c
  WHERE {_LOCATED.replace('latitude', 'e.latitude').replace('longitude', 'e.longitude')}
    AND abs(e.latitude - c.latitude) < 1e-2 AND abs(e.longitude - c.longitude) < 1e-2
  QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY d, c.city) = 1
)"""

USER_PROFILE_BOX_TOWNS = f"""WITH {_EV}, {_BOX_NEAREST}, {_TRACK}, {_PROFILE_TAIL.format(open_rule='')}"""

_EV_AS_OF = """ev AS (
  SELECT * FROM geo_events
  WHERE time_utc < TIMESTAMP '2024-07-01 00:00:00' AND ingested_at <= TIMESTAMP '2024-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC) = 1
)"""

USER_PROFILE_AT_2024_07_01 = (
    f"""WITH {_EV_AS_OF}, {_NEAREST}, {_TRACK}, """
    + _PROFILE_TAIL.format(open_rule="").replace(
        "SELECT l.user_id,", "SELECT TIMESTAMP '2024-07-01 00:00:00' AS as_of, l.user_id,"
    )
)

TOWN_MOVES = f"""WITH {_EV}, {_NEAREST}, {_TRACK}
SELECT user_id, event_id, time_utc, prev_city AS previous_city, city,
       round((epoch_us(time_utc) - epoch_us(prev_time)) / 86400000000.0, 9) AS gap_days
FROM runs WHERE prev_city IS NOT NULL AND prev_city <> city"""

TOWN_STAYS = f"""WITH {_EV}, {_NEAREST}, {_TRACK}
SELECT user_id, stay_no::INTEGER AS stay_no, city, arrived_at, ended_at,
       round(len_us / 86400000000.0, 9) AS days, is_open, events::BIGINT AS events
FROM stays"""

HOME_TOWNS = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
best AS (
  SELECT user_id, arg_max(city, stay_no) AS home_city, arg_max(arrived_at, stay_no) AS home_since,
         arg_max(round(len_us / 86400000000.0, 9), stay_no) AS home_days
  FROM stays WHERE len_us >= 27 * 86400000000 GROUP BY user_id
)
SELECT u.user_id, b.home_city, b.home_since, b.home_days
FROM (SELECT DISTINCT user_id FROM trk) u LEFT JOIN best b USING (user_id)"""

HOMES_AT_MONTH_ENDS = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
ends AS (
  SELECT unnest(generate_series(date_trunc('month', min(time_utc)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(time_utc)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS m
  FROM trk
),
so_far AS (
  SELECT m, user_id, stay_no, city, min(time_utc) AS a, max(time_utc) AS l
  FROM numbered JOIN ends ON time_utc < m GROUP BY ALL
),
lasting AS (
  SELECT *, coalesce(lead(a) OVER (PARTITION BY m, user_id ORDER BY stay_no), l) AS e FROM so_far
),
at_end AS (
  SELECT m, user_id, arg_max(city, stay_no) FILTER (epoch_us(e) - epoch_us(a) >= 27 * 86400000000) AS home
  FROM lasting GROUP BY ALL
),
dated AS (SELECT *, lag(home) OVER (PARTITION BY user_id ORDER BY m) AS before FROM at_end)
SELECT user_id, CAST(m - INTERVAL 1 MONTH AS DATE) AS month, before AS previous_home, home AS home_city
FROM dated WHERE home IS DISTINCT FROM before"""

TOWN_PRESENCE_BY_LOCAL_HOUR = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
zones AS (
  SELECT city, timezone AS tz FROM (
    SELECT * FROM geo_cities QUALIFY row_number() OVER (PARTITION BY city ORDER BY city_id) = 1
  ) WHERE timezone IS NOT NULL
),
moments AS (
  SELECT user_id, city, unnest(generate_series(arrived_at, ended_at, INTERVAL 30 MINUTE)) AS t FROM stays
  UNION ALL SELECT user_id, city, ended_at FROM stays
),
present AS (
  SELECT DISTINCT user_id, city, date_trunc('hour', timezone(tz, timezone('UTC', t))) AS h
  FROM moments JOIN zones USING (city)
),
active AS (
  SELECT DISTINCT e.user_id, city, date_trunc('hour', timezone(tz, timezone('UTC', e.time_utc))) AS h
  FROM ev e JOIN (SELECT DISTINCT user_id, city FROM stays) USING (user_id) JOIN zones USING (city)
)
SELECT p.city, CAST(hour(p.h) AS INTEGER) AS local_hour, count(DISTINCT p.user_id)::BIGINT AS users,
  count(*)::BIGINT AS user_hours, count_if(a.h IS NULL)::BIGINT AS quiet_hours
FROM present p LEFT JOIN active a ON a.user_id = p.user_id AND a.city = p.city AND a.h = p.h GROUP BY ALL"""

TOWNS_IN_FIRST_VISIT_ORDER = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
fv AS (SELECT user_id, city, min(time_utc) AS t, min_by(event_id, (time_utc, event_id)) AS e FROM trk GROUP BY user_id, city)
SELECT user_id, count(*)::BIGINT AS travel_count, array_to_string(list(city ORDER BY t, e), '|') AS travel_array
FROM fv GROUP BY user_id"""

TOWNS_SO_FAR = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
fv AS (SELECT user_id, city, min((time_utc, event_id)) AS k FROM trk GROUP BY user_id, city)
SELECT t.user_id, t.event_id, t.city,
       array_to_string(list(f.city ORDER BY f.city), '|') AS cities
FROM trk t JOIN fv f ON f.user_id = t.user_id AND f.k <= (t.time_utc, t.event_id)
GROUP BY t.user_id, t.event_id, t.city"""

TRAVEL_RATES = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
g AS (
  SELECT user_id, count(*) - 1 AS moves, min(arrived_at) AS t0, max(ended_at) AS t1,
         count(DISTINCT city) AS towns
  FROM stays GROUP BY user_id
)
SELECT user_id, moves::BIGINT AS moves, round((epoch_us(t1) - epoch_us(t0)) / 86400000000.0, 9) AS span_days,
  round(CASE WHEN t1 > t0 THEN moves * 30 / ((epoch_us(t1) - epoch_us(t0)) / 86400000000.0) END, 9) AS moves_per_30_days,
  towns::BIGINT AS towns
FROM g"""

TOP_ARRIVAL_TOWNS = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
g AS (SELECT city, count(*) AS arrivals, count(DISTINCT user_id) AS travellers FROM stays WHERE stay_no > 1 GROUP BY city)
SELECT (row_number() OVER (ORDER BY arrivals DESC, city))::INTEGER AS rank, city,
       arrivals::BIGINT AS arrivals, travellers::BIGINT AS travellers
FROM g ORDER BY arrivals DESC, city LIMIT 10"""

TOWN_TO_TOWN_MOVES = f"""WITH {_EV}, {_NEAREST}, {_TRACK}
SELECT a.city AS from_city, b.city AS to_city, count(*)::BIGINT AS moves,
       count(DISTINCT a.user_id)::BIGINT AS travellers
FROM stays a JOIN stays b ON a.user_id = b.user_id AND b.stay_no = a.stay_no + 1
GROUP BY a.city, b.city"""

EVENT_DEFECTS_PER_DAY = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS k FROM geo_events
),
x AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_date, unnest([
    CASE WHEN k > 1 THEN 'repeat' END,
    CASE WHEN event_type IS NULL OR event_type NOT IN ('message','reaction','subscription','registration') THEN 'bad_type' END,
    CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_position' END,
    CASE WHEN coalesce(isnan(latitude), false) OR coalesce(isnan(longitude), false) THEN 'nan_position' END,
    CASE WHEN coalesce(NOT (latitude BETWEEN -90 AND 90), false) OR coalesce(NOT (longitude BETWEEN -180 AND 180), false) THEN 'out_of_range' END,
    CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_position' END,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AND timezone IS NULL THEN 'missing_timezone' END,
    CASE WHEN event_type = 'message' AND recipient_id IS NULL THEN 'missing_recipient' END,
    CASE WHEN event_type = 'subscription' AND channel_id IS NULL THEN 'missing_channel' END,
    CASE WHEN (event_type = 'reaction' AND reaction_id IS NULL) OR (event_type = 'subscription' AND subscription_id IS NULL)
           OR (event_type = 'registration' AND registration_id IS NULL) THEN 'missing_type_id' END,
    CASE WHEN time_utc > ingested_at THEN 'future_time' END
  ]) AS reason FROM r
)
SELECT ingest_date, reason, count(*)::BIGINT AS rows FROM x WHERE reason IS NOT NULL GROUP BY ALL"""

LANDING_DELAY_BUCKETS = """WITH f AS (
  SELECT * FROM geo_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
),
d AS (SELECT epoch_us(ingested_at) - epoch_us(time_utc) AS us FROM f),
b AS (
  SELECT us, CASE WHEN us < 0 THEN 'negative' WHEN us < 3600000000 THEN 'under_1h'
    WHEN us < 86400000000 THEN '1h_to_1d' WHEN us < 3 * 86400000000 THEN '1d_to_3d'
    WHEN us < 7 * 86400000000 THEN '3d_to_7d' WHEN us < 30 * 86400000000 THEN '7d_to_30d'
    ELSE 'over_30d' END AS delay_bucket FROM d
)
SELECT delay_bucket, count(*)::BIGINT AS events, round(count(*) / (SELECT count(*) FROM b), 9) AS share,
       round(max(us) / 3600000000.0, 6) AS max_delay_hours
FROM b GROUP BY delay_bucket"""

REPEATED_DELIVERIES = """WITH g AS (
  SELECT event_id, count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM geo_events GROUP BY event_id HAVING count(*) > 1
),
v AS (
  SELECT event_id, count(*) AS versions FROM (
    SELECT DISTINCT event_id, user_id, event_type, time_utc, latitude, longitude, timezone, recipient_id,
           channel_id, reaction_id, subscription_id, registration_id
    FROM geo_events WHERE event_id IN (SELECT event_id FROM g)
  ) GROUP BY event_id
)
SELECT g.event_id, g.copies::BIGINT AS copies, v.versions::BIGINT AS versions, first_ingested_at, last_ingested_at
FROM g JOIN v USING (event_id)"""

UNKNOWN_RECIPIENTS = f"""WITH {_EV}
SELECT recipient_id, count(*)::BIGINT AS messages, count(DISTINCT user_id)::BIGINT AS senders, min(time_utc) AS first_at
FROM ev WHERE event_type = 'message' AND recipient_id IS NOT NULL
  AND recipient_id NOT IN (SELECT DISTINCT user_id FROM geo_events)
GROUP BY recipient_id"""

TOWN_DIMENSION_PROBLEMS = """WITH c AS (SELECT *, count(*) OVER (PARTITION BY city) AS same FROM geo_cities),
ov AS (
  SELECT DISTINCT a.city_id FROM geo_cities a, geo_cities b
  WHERE a.city_id <> b.city_id AND abs(a.latitude - b.latitude) < 2e-2 AND abs(a.longitude - b.longitude) < 2e-2
),
x AS (
  SELECT city_id, city, unnest([
    CASE WHEN timezone IS NULL THEN 'missing_timezone' END,
    CASE WHEN regexp_matches(city, '^\\s|\\s$') THEN 'untrimmed_name' END,
    CASE WHEN contains(city, '  ') THEN 'repeated_blanks' END,
    CASE WHEN same > 1 THEN 'duplicate_name' END,
    CASE WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) THEN 'out_of_range' END,
    CASE WHEN city_id IN (SELECT city_id FROM ov) THEN 'box_overlap' END
  ]) AS problem FROM c
)
SELECT city_id, problem, city FROM x WHERE problem IS NOT NULL"""

_MERGED = """allrows AS (
  SELECT *, 'upsert' AS op FROM geo_events UNION ALL SELECT * FROM event_delta
),
merged AS (
  SELECT * EXCLUDE (op) FROM allrows
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, (op = 'delete') DESC) = 1
     AND op <> 'delete'
)"""

EVENTS_AFTER_DELTA = f"""WITH {_MERGED} SELECT * FROM merged"""

DELTA_OUTCOMES = f"""WITH {_EV}, {_MERGED},
ids AS (SELECT DISTINCT event_id FROM event_delta),
j AS (
  SELECT i.event_id, b.event_id IS NOT NULL AS pb, a.event_id IS NOT NULL AS pa,
    (b.user_id IS NOT DISTINCT FROM a.user_id AND b.event_type IS NOT DISTINCT FROM a.event_type
     AND b.time_utc IS NOT DISTINCT FROM a.time_utc AND b.latitude IS NOT DISTINCT FROM a.latitude
     AND b.longitude IS NOT DISTINCT FROM a.longitude AND b.timezone IS NOT DISTINCT FROM a.timezone
     AND b.recipient_id IS NOT DISTINCT FROM a.recipient_id AND b.channel_id IS NOT DISTINCT FROM a.channel_id
     AND b.reaction_id IS NOT DISTINCT FROM a.reaction_id AND b.subscription_id IS NOT DISTINCT FROM a.subscription_id
     AND b.registration_id IS NOT DISTINCT FROM a.registration_id) AS same
  FROM ids i LEFT JOIN ev b USING (event_id) LEFT JOIN merged a USING (event_id)
)
SELECT CASE WHEN NOT pb AND pa THEN 'inserted' WHEN pb AND pa AND same THEN 'unchanged'
  WHEN pb AND pa THEN 'updated' WHEN pb THEN 'deleted' ELSE 'delete_missing' END AS outcome,
  count(*)::BIGINT AS events
FROM j GROUP BY 1"""

TOWNS_AFTER_CHANGES = """WITH last AS (
  SELECT * FROM city_changes QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT city_id, city, latitude, longitude, timezone FROM geo_cities WHERE city_id NOT IN (SELECT city_id FROM last)
UNION ALL
SELECT city_id, city, latitude, longitude, timezone FROM last WHERE op = 'upsert'"""

def _nearest_of(towns: str, name: str) -> str:
    """Each event's nearest row of a table of towns, all towns measured."""
    return f"""{name} AS (
  SELECT e.event_id, e.user_id, c.city_id, c.city
  FROM ev e, {towns} c WHERE {_LOCATED.replace('latitude', 'e.latitude').replace('longitude', 'e.longitude')}
  QUALIFY row_number() OVER (
    PARTITION BY e.event_id ORDER BY {_hav('e.latitude', 'e.longitude', 'c.latitude', 'c.longitude')}, c.city, c.city_id) = 1
)"""


EVENTS_MOVED_BY_TOWN_CHANGES = f"""WITH {_EV}, changed AS ({TOWNS_AFTER_CHANGES}),
{_nearest_of('geo_cities', 'o')}, {_nearest_of('changed', 'n')}
SELECT o.city_id AS old_city_id, n.city_id AS new_city_id, o.city AS old_city, n.city AS new_city,
  count(*)::BIGINT AS events, count(DISTINCT o.user_id)::BIGINT AS users
FROM o JOIN n USING (event_id) WHERE o.city_id <> n.city_id OR o.city <> n.city GROUP BY ALL"""

VALID_LANDED_EVENTS = f"""WITH {_EV}
SELECT *, CAST(time_utc AS DATE) AS event_date FROM ev
WHERE event_type IN ('message','reaction','subscription','registration')
  AND NOT ((latitude IS NULL) <> (longitude IS NULL))
  AND NOT (coalesce(isnan(latitude), false) OR coalesce(isnan(longitude), false))
  AND NOT (coalesce(NOT (latitude BETWEEN -90 AND 90), false) OR coalesce(NOT (longitude BETWEEN -180 AND 180), false))"""

_MEMBERS = """mem AS (
  SELECT channel_id, user_id, count(DISTINCT event_id) AS subscriptions, min(time_utc) AS first_at, max(time_utc) AS last_at
  FROM ev WHERE event_type = 'subscription' AND channel_id IS NOT NULL GROUP BY channel_id, user_id
)"""

CHANNEL_MEMBERSHIP = f"""WITH {_EV}, {_MEMBERS}
SELECT channel_id, user_id, subscriptions::BIGINT AS subscriptions, first_at, last_at FROM mem"""

_PAIRS = """pairs AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS shared_channels
  FROM mem a JOIN mem b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
  GROUP BY 1, 2
),
contacts AS (
  SELECT DISTINCT least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right
  FROM ev WHERE event_type = 'message' AND recipient_id IS NOT NULL AND user_id <> recipient_id
)"""

SHARED_CHANNEL_PAIRS = f"""WITH {_EV}, {_MEMBERS}, {_PAIRS}
SELECT user_left, user_right, shared_channels::BIGINT AS shared_channels FROM pairs"""

MESSAGE_CONTACTS = f"""WITH {_EV}
SELECT least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right,
  count(*) FILTER (WHERE user_id < recipient_id)::BIGINT AS left_to_right,
  count(*) FILTER (WHERE user_id > recipient_id)::BIGINT AS right_to_left
FROM ev WHERE event_type = 'message' AND recipient_id IS NOT NULL AND user_id <> recipient_id
GROUP BY 1, 2"""

UNCONTACTED_SHARED_PAIRS = f"""WITH {_EV}, {_MEMBERS}, {_PAIRS}
SELECT p.user_left, p.user_right, p.shared_channels::BIGINT AS shared_channels
FROM pairs p ANTI JOIN contacts c USING (user_left, user_right)"""

_POS = f"""pos AS (
  SELECT user_id, arg_max(event_id, (time_utc, event_id)) AS event_id
  FROM ev WHERE event_type = 'message' AND {_LOCATED} GROUP BY user_id
),
lp AS (SELECT e.* FROM ev e JOIN pos p USING (user_id, event_id))"""

_POS_TOWN = f"""pnear AS (
  SELECT p.user_id, c.city, c.timezone AS city_timezone,
         {_hav('p.latitude', 'p.longitude', 'c.latitude', 'c.longitude')} AS d
  FROM lp p, geo_cities c
  QUALIFY row_number() OVER (PARTITION BY p.user_id ORDER BY d, c.city) = 1
)"""

LAST_KNOWN_POSITION = f"""WITH {_EV}, {_POS}, {_POS_TOWN}
SELECT p.user_id, p.event_id, p.time_utc, p.latitude, p.longitude, n.city,
       coalesce(p.timezone, n.city_timezone) AS timezone
FROM lp p JOIN pnear n USING (user_id)"""

_NEARBY = f"""nearby AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right,
         {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM lp a, lp b WHERE a.user_id < b.user_id
    AND {_hav('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 1.0
)"""

USERS_WITHIN_1KM = f"""WITH {_EV}, {_POS}, {_NEARBY}
SELECT user_left, user_right, round(distance_km, 6) AS distance_km FROM nearby"""

_RECS = """recs AS (
  SELECT n.user_left, n.user_right FROM nearby n
  SEMI JOIN pairs p USING (user_left, user_right)
  ANTI JOIN contacts c USING (user_left, user_right)
)"""

FRIEND_RECOMMENDATIONS = (
    "WITH " + _EV + ", " + _MEMBERS + ", " + _PAIRS + ", " + _POS + ", " + _POS_TOWN + ", " + _NEARBY + ", " + _RECS + """
SELECT r.user_left, r.user_right,
  coalesce(a.timezone, na.city_timezone) AS left_timezone, coalesce(b.timezone, nb.city_timezone) AS right_timezone,
  a.time_utc AS left_time_utc, b.time_utc AS right_time_utc,
  CASE WHEN coalesce(a.timezone, na.city_timezone) IS NULL THEN NULL
       ELSE timezone(coalesce(a.timezone, na.city_timezone), timezone('UTC', a.time_utc)) END AS local_time
FROM recs r JOIN lp a ON a.user_id = r.user_left JOIN lp b ON b.user_id = r.user_right
JOIN pnear na ON na.user_id = r.user_left JOIN pnear nb ON nb.user_id = r.user_right"""
)

FRIEND_RECOMMENDATIONS_TWO_SUBSCRIPTIONS = FRIEND_RECOMMENDATIONS.replace(
    "GROUP BY channel_id, user_id\n)", "GROUP BY channel_id, user_id HAVING count(DISTINCT event_id) >= 2\n)"
)

RECOMMENDATIONS_RECEIVED = (
    "WITH " + _EV + ", " + _MEMBERS + ", " + _PAIRS + ", " + _POS + ", " + _POS_TOWN + ", " + _NEARBY + ", " + _RECS + """,
sides AS (SELECT user_left AS user_id, user_right AS other FROM recs UNION ALL SELECT user_right, user_left FROM recs)
SELECT b.user_id, count(*)::BIGINT AS recommendations, count(DISTINCT n.city)::BIGINT AS towns
FROM sides b LEFT JOIN pnear n ON n.user_id = b.other GROUP BY b.user_id"""
)

CONTACT_AFTER_RECOMMENDATION = (
    "WITH " + _EV_AS_OF + ", " + _MEMBERS + ", " + _PAIRS + ", " + _POS + ", " + _NEARBY + ", " + _RECS
    + _EV.replace("ev AS", ", everything AS", 1) + """,
met AS (
  SELECT least(user_id, recipient_id) AS user_left, greatest(user_id, recipient_id) AS user_right,
         min(time_utc) AS first_message_at
  FROM everything WHERE event_type = 'message' AND recipient_id IS NOT NULL GROUP BY ALL
)
SELECT user_left, user_right, first_message_at,
  CASE WHEN first_message_at IS NULL THEN 'none'
       WHEN first_message_at >= TIMESTAMP '2024-07-01 00:00:00' THEN 'later' ELSE 'already' END AS outcome
FROM recs LEFT JOIN met USING (user_left, user_right)"""
)

PAIR_FUNNEL = (
    "WITH " + _EV + ", " + _MEMBERS + ", " + _PAIRS + ", " + _POS + ", " + _NEARBY + """,
s2 AS (SELECT * FROM pairs ANTI JOIN contacts USING (user_left, user_right)),
s3 AS (SELECT * FROM s2 WHERE user_left IN (SELECT user_id FROM lp) AND user_right IN (SELECT user_id FROM lp)),
s4 AS (SELECT * FROM s3 SEMI JOIN nearby USING (user_left, user_right))
SELECT 1 AS step, 'shared_channel' AS stage, (SELECT count(*) FROM pairs)::BIGINT AS pairs
UNION ALL SELECT 2, 'never_contacted', (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'both_located', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'within_radius', (SELECT count(*) FROM s4)"""
)

CHANNEL_REACH = f"""WITH {_EV}, {_MEMBERS}, {_POS}, {_POS_TOWN},
m AS (SELECT mem.channel_id, mem.user_id, n.city FROM mem LEFT JOIN pnear n USING (user_id)),
t AS (SELECT channel_id, city, count(*) AS n FROM m WHERE city IS NOT NULL GROUP BY 1, 2),
top AS (SELECT channel_id, count(*) AS towns, arg_min(city, (-n, city)) AS top_city FROM t GROUP BY 1)
SELECT m.channel_id, count(*)::BIGINT AS members, count(m.city)::BIGINT AS located_members,
  coalesce(max(top.towns), 0)::BIGINT AS towns, max(top.top_city) AS top_city
FROM m LEFT JOIN top USING (channel_id) GROUP BY m.channel_id"""

_ZONED = f"""zoned AS (
  SELECT e.*, n.city AS zone_id FROM ev e LEFT JOIN near n USING (event_id)
)"""

_WEEKLY = """weekly AS (
  SELECT {month} AS month, {week} AS week, zone_id,
    count(*)::BIGINT AS week_event,
    count(*) FILTER (WHERE event_type = 'message')::BIGINT AS week_message,
    count(reaction_id)::BIGINT AS week_reaction,
    count(subscription_id)::BIGINT AS week_subscription,
    count(registration_id)::BIGINT AS week_user,
    count(DISTINCT user_id)::BIGINT AS week_active_user
  FROM {source} GROUP BY ALL
)"""

_DATE_KEYS = dict(month="CAST(date_trunc('month', time_utc) AS DATE)", week="CAST(date_trunc('week', time_utc) AS DATE)")
_NUMBER_KEYS = dict(month="CAST(month(time_utc) AS INTEGER)", week="CAST(weekofyear(time_utc) AS INTEGER)")

_MONTH_SUMS = """SELECT *,
  sum(week_message) OVER m::BIGINT AS month_message, sum(week_reaction) OVER m::BIGINT AS month_reaction,
  sum(week_subscription) OVER m::BIGINT AS month_subscription, sum(week_user) OVER m::BIGINT AS month_user
FROM weekly WINDOW m AS (PARTITION BY month, zone_id)"""

ZONE_WEEKLY_ACTIVITY = f"WITH {_EV}, {_NEAREST}, {_ZONED}, " + _WEEKLY.format(source="zoned", **_DATE_KEYS) + "\n" + _MONTH_SUMS

ZONE_ACTIVITY_BY_WEEK_NUMBER = f"WITH {_EV}, {_NEAREST}, {_ZONED}, " + _WEEKLY.format(source="zoned", **_NUMBER_KEYS) + "\n" + _MONTH_SUMS

_FILL_CTE = f"""x AS (
  SELECT *, {_LOCATED} AS loc FROM ev
),
y AS (
  SELECT *,
    coalesce(last_value(CASE WHEN loc THEN latitude END IGNORE NULLS) OVER w,
             first_value(CASE WHEN loc THEN latitude END IGNORE NULLS) OVER a) AS flat,
    coalesce(last_value(CASE WHEN loc THEN longitude END IGNORE NULLS) OVER w,
             first_value(CASE WHEN loc THEN longitude END IGNORE NULLS) OVER a) AS flon
  FROM x
  WINDOW w AS (PARTITION BY user_id ORDER BY time_utc, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY user_id ORDER BY time_utc, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
filled AS (
  SELECT * EXCLUDE (latitude, longitude), CASE WHEN loc THEN latitude ELSE flat END AS latitude,
         CASE WHEN loc THEN longitude ELSE flon END AS longitude FROM y
),
fnear AS (
  SELECT f.event_id, c.city, {_hav('f.latitude', 'f.longitude', 'c.latitude', 'c.longitude')} AS d
  FROM filled f, geo_cities c WHERE f.latitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY f.event_id ORDER BY d, c.city) = 1
),
fz AS (SELECT f.*, n.city AS zone_id FROM filled f LEFT JOIN fnear n USING (event_id))"""

ZONE_WEEKLY_ACTIVITY_FILLED = f"WITH {_EV}, {_FILL_CTE}, " + _WEEKLY.format(source="fz", **_DATE_KEYS) + "\n" + _MONTH_SUMS

ZONE_WEEKLY_ACTIVITY_BOX_FANOUT = (
    f"""WITH {_EV}, bz AS (
  SELECT e.*, c.city AS zone_id FROM ev e LEFT JOIN geo_cities c
    ON abs(e.latitude - c.latitude) < 1e-2 AND abs(e.longitude - c.longitude) < 1e-2
    AND {_LOCATED.replace('latitude', 'e.latitude').replace('longitude', 'e.longitude')}
), """
    + _WEEKLY.format(source="bz", **_DATE_KEYS)
    + "\n"
    + _MONTH_SUMS
)

ZONE_RUNNING_TOTALS = f"WITH {_EV}, {_NEAREST}, {_ZONED}, " + _WEEKLY.format(source="zoned", **_DATE_KEYS) + """
SELECT month, week, zone_id, week_message, week_reaction, week_subscription, week_user,
  sum(week_message) OVER c::BIGINT AS cum_message, sum(week_reaction) OVER c::BIGINT AS cum_reaction,
  sum(week_subscription) OVER c::BIGINT AS cum_subscription, sum(week_user) OVER c::BIGINT AS cum_user
FROM weekly WINDOW c AS (PARTITION BY zone_id ORDER BY month, week ROWS UNBOUNDED PRECEDING)"""

ZONE_MONTHLY_ACTIVITY = f"""WITH {_EV}, {_NEAREST}, {_ZONED}
SELECT CAST(date_trunc('month', time_utc) AS DATE) AS month, zone_id, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_type = 'message')::BIGINT AS messages, count(reaction_id)::BIGINT AS reactions,
  count(subscription_id)::BIGINT AS subscriptions, count(registration_id)::BIGINT AS registrations,
  count(DISTINCT user_id)::BIGINT AS active_users
FROM zoned GROUP BY ALL"""

TOP_ACTIVE_TOWNS = f"""WITH {_EV}, {_FILL_CTE},
g AS (
  SELECT zone_id AS city, count(*) FILTER (WHERE event_type = 'message') AS messages,
    count(reaction_id) AS reactions, count(subscription_id) AS subscriptions,
    count(DISTINCT CASE WHEN event_type = 'message' OR reaction_id IS NOT NULL OR subscription_id IS NOT NULL THEN user_id END) AS users
  FROM fz WHERE zone_id IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY messages + reactions + subscriptions DESC, city))::INTEGER AS rank, city,
  (messages + reactions + subscriptions)::BIGINT AS activity, messages::BIGINT AS messages,
  reactions::BIGINT AS reactions, subscriptions::BIGINT AS subscriptions, users::BIGINT AS users
FROM g ORDER BY activity DESC, city LIMIT 10"""

TOP_REGISTRATION_TOWNS = f"""WITH {_EV}, {_FILL_CTE},
g AS (SELECT zone_id AS city, count(*) AS registrations, count(DISTINCT user_id) AS users
      FROM fz WHERE zone_id IS NOT NULL AND registration_id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY registrations DESC, city))::INTEGER AS rank, city,
  registrations::BIGINT AS registrations, users::BIGINT AS users
FROM g ORDER BY registrations DESC, city LIMIT 10"""

MONTHLY_REGISTRATIONS = f"""WITH {_EV}, {_FILL_CTE}
SELECT CAST(date_trunc('month', time_utc) AS DATE) AS month, zone_id AS city,
  count(*)::BIGINT AS registrations, count(DISTINCT user_id)::BIGINT AS users
FROM fz WHERE registration_id IS NOT NULL GROUP BY ALL"""

TOWN_LOCAL_HOURS = f"""WITH {_EV}, {_NEAREST}, {_TRACK},
h AS (
  SELECT city, user_id, CAST(hour(timezone(coalesce(timezone, city_timezone), timezone('UTC', time_utc))) AS INTEGER) AS local_hour
  FROM trk WHERE coalesce(timezone, city_timezone) IS NOT NULL
)
SELECT city, local_hour, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users FROM h GROUP BY ALL"""

TOWN_MONTHLY_SHARE = f"""WITH {_EV}, {_NEAREST},
g AS (
  SELECT CAST(date_trunc('month', e.time_utc) AS DATE) AS month, n.city, count(*) AS events
  FROM ev e JOIN near n USING (event_id)
  WHERE e.event_type IN ('message', 'reaction', 'subscription') GROUP BY ALL
)
SELECT month, city, events::BIGINT AS events, round(events / sum(events) OVER (PARTITION BY month), 9) AS share FROM g"""

FAST_TOWN_MOVES = f"""WITH {_EV}, {_NEAREST},
t AS (SELECT e.event_id, e.user_id, e.time_utc, e.latitude, e.longitude, n.city FROM ev e JOIN near n USING (event_id)),
p AS (
  SELECT *, lag(city) OVER w AS from_city, lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon,
         lag(time_utc) OVER w AS ptime
  FROM t WINDOW w AS (PARTITION BY user_id ORDER BY time_utc, event_id)
),
m AS (
  SELECT event_id, user_id, from_city, city AS to_city, {_hav('plat', 'plon', 'latitude', 'longitude')} AS distance_km,
         (epoch_us(time_utc) - epoch_us(ptime)) / 3600000000.0 AS hours
  FROM p WHERE from_city <> city
)
SELECT * FROM m WHERE distance_km > 1000 * hours"""

RETENTION_BY_COHORT = f"""WITH {_EV}, {_FILL_CTE},
reg AS (
  SELECT user_id, arg_min(event_id, (time_utc, event_id)) AS event_id
  FROM ev WHERE registration_id IS NOT NULL GROUP BY user_id
),
c AS (
  SELECT r.user_id, CAST(date_trunc('month', f.time_utc) AS DATE) AS cohort_month, f.zone_id AS city
  FROM reg r JOIN fz f USING (event_id)
),
sizes AS (SELECT cohort_month, city, count(*) AS cohort_users FROM c GROUP BY ALL),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', time_utc) AS DATE) AS month FROM ev),
later AS (
  SELECT c.cohort_month, c.city, date_diff('month', c.cohort_month, a.month)::INTEGER AS months_since, count(*) AS active_users
  FROM c JOIN active a USING (user_id) WHERE a.month >= c.cohort_month GROUP BY ALL
)
SELECT l.cohort_month, l.city, l.months_since, s.cohort_users, l.active_users, l.active_users / s.cohort_users AS retention
FROM later l JOIN sizes s ON s.cohort_month = l.cohort_month AND s.city IS NOT DISTINCT FROM l.city"""

DEFECTS_BY_CLIENT = """WITH first AS (
  SELECT * FROM geo_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
)
SELECT platform, app_version, count(*) AS events, count(DISTINCT device_id) AS devices,
  count(*) FILTER (WHERE time_utc > ingested_at) AS future_time,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                   AND timezone IS NULL) AS missing_timezone,
  count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL) OR isnan(latitude) OR isnan(longitude)
                   OR abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)) AS bad_position
FROM first LEFT JOIN event_clients USING (event_id) GROUP BY ALL"""

CHANNEL_TOWN_SHARES = f"""WITH {_EV}, {_MEMBERS}, {_POS}, {_POS_TOWN},
town AS (SELECT city, count(*) / sum(count(*)) OVER () AS town_share FROM pnear GROUP BY city),
m AS (SELECT channel_id, city, count(*) AS members FROM mem JOIN pnear USING (user_id) GROUP BY ALL),
s AS (SELECT *, members / sum(members) OVER (PARTITION BY channel_id) AS channel_share FROM m)
SELECT channel_id, city, members, channel_share, town_share, channel_share / town_share AS affinity FROM s JOIN town USING (city)"""

_POSITIONED = f"""near AS (
  SELECT e.*, c.city, {_hav('e.latitude', 'e.longitude', 'c.latitude', 'c.longitude')} AS d
  FROM ev e, geo_cities c WHERE abs(e.latitude) <= 90 AND abs(e.longitude) <= 180 AND NOT isnan(e.latitude + e.longitude)
  QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY d, c.city) = 1
)"""

TOWN_TO_TOWN_MESSAGES = f"""WITH {_EV}, {_POSITIONED},
m AS (
  SELECT s.event_id, any_value(s.user_id) AS sender, any_value(s.city) AS from_city,
         any_value(s.latitude) AS lat, any_value(s.longitude) AS lon,
         arg_max(r.event_id, (r.time_utc, r.event_id)) AS met
  FROM near s LEFT JOIN near r ON r.user_id = s.recipient_id AND r.time_utc <= s.time_utc
  WHERE s.event_type = 'message' AND s.recipient_id <> s.user_id GROUP BY s.event_id
)
SELECT m.from_city, r.city AS to_city, count(*) AS messages, count(DISTINCT sender) AS senders,
  count(*) FILTER (WHERE {_hav('m.lat', 'm.lon', 'r.latitude', 'r.longitude')} <= 1.0) AS nearby_messages
FROM m LEFT JOIN near r ON r.event_id = m.met GROUP BY ALL"""

TEN_BEST_SUGGESTIONS = (
    "WITH " + _EV + ", " + _MEMBERS + ", " + _PAIRS + ", " + _POS + ", " + _NEARBY + ", " + _RECS + """,
c AS (SELECT user_left AS a, user_right AS b FROM contacts UNION ALL SELECT user_right, user_left FROM contacts),
facts AS (
  SELECT r.user_left, r.user_right, n.distance_km, p.shared_channels,
    (SELECT count(*) FROM c x JOIN c y ON x.b = y.b WHERE x.a = r.user_left AND y.a = r.user_right) AS shared_contacts
  FROM recs r JOIN nearby n USING (user_left, user_right) JOIN pairs p USING (user_left, user_right)
),
sides AS (
  SELECT user_left AS user_id, user_right AS suggested_id, * EXCLUDE (user_left, user_right) FROM facts
  UNION ALL SELECT user_right, user_left, * EXCLUDE (user_left, user_right) FROM facts
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY shared_contacts DESC, shared_channels DESC, distance_km,
  suggested_id)::INTEGER AS rank, suggested_id, shared_contacts, shared_channels, distance_km
FROM sides QUALIFY rank <= 10"""
)

ORACLE_SQL = {
    "event_city_assignment": EVENT_NEAREST_TOWN,
    "city_box_matches": EVENT_BOX_MATCHES,
    "box_match_summary": BOX_COUNT_HISTOGRAM,
    "event_location_fill": AS_OF_POSITION_FILL,
    "event_local_time": EVENT_WALL_CLOCK,
    "overlapping_city_boxes": OVERLAPPING_TOWN_BOXES,
    "user_profile_mart": USER_PROFILE,
    "user_profile_closed_stays": USER_PROFILE_COMPLETED_STAYS,
    "user_profile_box_match": USER_PROFILE_BOX_TOWNS,
    "user_profile_as_of": USER_PROFILE_AT_2024_07_01,
    "user_city_moves": TOWN_MOVES,
    "city_stays": TOWN_STAYS,
    "home_city": HOME_TOWNS,
    "home_moves": HOMES_AT_MONTH_ENDS,
    "town_dwell_by_hour": TOWN_PRESENCE_BY_LOCAL_HOUR,
    "travel_summary": TOWNS_IN_FIRST_VISIT_ORDER,
    "cities_so_far": TOWNS_SO_FAR,
    "travel_frequency": TRAVEL_RATES,
    "popular_destinations": TOP_ARRIVAL_TOWNS,
    "city_travel_flows": TOWN_TO_TOWN_MOVES,
    "event_quality_report": EVENT_DEFECTS_PER_DAY,
    "late_arrival_report": LANDING_DELAY_BUCKETS,
    "duplicate_event_report": REPEATED_DELIVERIES,
    "unknown_recipient_report": UNKNOWN_RECIPIENTS,
    "city_table_validation": TOWN_DIMENSION_PROBLEMS,
    "event_delta_merge": EVENTS_AFTER_DELTA,
    "event_delta_audit": DELTA_OUTCOMES,
    "city_change_merge": TOWNS_AFTER_CHANGES,
    "town_change_impact": EVENTS_MOVED_BY_TOWN_CHANGES,
    "raw_event_ingest": VALID_LANDED_EVENTS,
    "channel_members": CHANNEL_MEMBERSHIP,
    "channel_member_pairs": SHARED_CHANNEL_PAIRS,
    "contact_edges": MESSAGE_CONTACTS,
    "uncontacted_member_pairs": UNCONTACTED_SHARED_PAIRS,
    "last_position": LAST_KNOWN_POSITION,
    "nearby_user_pairs": USERS_WITHIN_1KM,
    "friend_recommendation_mart": FRIEND_RECOMMENDATIONS,
    "friend_recommendation_two_subscriptions": FRIEND_RECOMMENDATIONS_TWO_SUBSCRIPTIONS,
    "recommendations_per_user": RECOMMENDATIONS_RECEIVED,
    "recommendation_outcomes": CONTACT_AFTER_RECOMMENDATION,
    "recommendation_funnel": PAIR_FUNNEL,
    "channel_geo_reach": CHANNEL_REACH,
    "zone_events_mart": ZONE_WEEKLY_ACTIVITY,
    "zone_events_week_numbers": ZONE_ACTIVITY_BY_WEEK_NUMBER,
    "zone_events_filled": ZONE_WEEKLY_ACTIVITY_FILLED,
    "zone_events_box_fanout": ZONE_WEEKLY_ACTIVITY_BOX_FANOUT,
    "zone_running_totals": ZONE_RUNNING_TOTALS,
    "zone_monthly_counts": ZONE_MONTHLY_ACTIVITY,
    "busiest_zones": TOP_ACTIVE_TOWNS,
    "registration_hotspots": TOP_REGISTRATION_TOWNS,
    "monthly_registrations_by_city": MONTHLY_REGISTRATIONS,
    "zone_local_hour_activity": TOWN_LOCAL_HOURS,
    "city_activity_share": TOWN_MONTHLY_SHARE,
    "implausible_moves": FAST_TOWN_MOVES,
    "registration_cohort_retention": RETENTION_BY_COHORT,
    "client_defect_report": DEFECTS_BY_CLIENT,
    "channel_town_affinity": CHANNEL_TOWN_SHARES,
    "town_message_flows": TOWN_TO_TOWN_MESSAGES,
    "friend_suggestion_list": TEN_BEST_SUGGESTIONS,
}
