"""DuckDB reference queries that compute the streaming jobs' final output from snapshot tables."""

from footfall.plans.comments.sql import (
    COMMENT_COLUMNS,
    DELIVERED,
    YEAR,
    json_field,
    json_fields,
)
from footfall.plans.weblog.sql import STEPS, numbered_sessions

IS_EMPTY = r"""
CASE WHEN payload IS NULL OR NOT regexp_matches(payload, '\S') THEN true
     WHEN json_type(try_cast(payload AS JSON)) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          THEN try_cast(payload AS DOUBLE) = 0
     ELSE coalesce(json(try_cast(payload AS JSON))::VARCHAR IN ('null', 'false', '""', '[]', '{}'),
                   false) END
"""

ROUTED = (
    f"SELECT * FROM feed_messages JOIN feed_routes USING (channel) WHERE NOT {IS_EMPTY}"
)

FEED_RELAY = f"SELECT topic, payload AS value FROM ({ROUTED}) WHERE feed_number = 4"

FEED_RELAY_ALL_TOPICS = f"SELECT topic, payload AS value FROM ({ROUTED})"

FEED_RELAY_DEDUPE = f"""
SELECT topic, message_id, published_at, payload AS value
FROM ({ROUTED}) GROUP BY channel, topic, message_id, published_at, payload
"""

FEED_FIELD_PROFILE = f"""
SELECT channel, key AS field,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen
FROM (SELECT channel, published_at, unnest(map_entries(fields), recursive := true)
      FROM ({json_fields("feed_messages", "payload")}))
GROUP BY 1, 2, 3
"""

FEED_SILENCES = """
SELECT channel, received_at AS silent_from, coalesce(resumed, newest) AS silent_until,
       date_diff('microsecond', silent_from, silent_until) / 1e6 AS seconds,
       resumed IS NULL AS is_open
FROM (SELECT *, lead(received_at) OVER (PARTITION BY channel ORDER BY received_at) AS resumed,
             max(received_at) OVER () AS newest
      FROM feed_messages)
WHERE seconds > 300
"""

STREAM_TOPIC_RATES = f"""
SELECT topic, date_trunc('hour', published_at) AS window_start, count(*) AS messages,
       count(*) FILTER (is_empty) AS empty_payloads,
       coalesce(sum(strlen(payload)) FILTER (NOT is_empty), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (received_at > published_at + INTERVAL 600 SECOND) AS late
FROM (SELECT *, {IS_EMPTY} AS is_empty FROM feed_messages) LEFT JOIN feed_routes USING (channel)
GROUP BY topic, window_start
"""

_ITEM_VALUES = {
    "VARCHAR": "CASE WHEN json_type({0}) = 'VARCHAR' THEN {0} ->> '$' END",
    "DOUBLE": "CASE WHEN json_type({0}) SIMILAR TO 'U?BIGINT|DOUBLE' THEN {0}::DOUBLE END",
    "BIGINT": "CASE WHEN json_type({0}) SIMILAR TO 'U?BIGINT' THEN try_cast({0} AS BIGINT) END",
    "VARCHAR[]": """CASE WHEN json_type({0}) = 'ARRAY' AND json_type({0}, '$[*]') <@ ['VARCHAR']
                         THEN {0} ->> '$[*]' END""",
}


def _item_field(topics: str, kind: str, *paths: str) -> str:
    return ", ".join(
        f"CASE WHEN topic SIMILAR TO '{topics}' THEN "
        + _ITEM_VALUES[kind].format(f"json_extract(item, '$.{path}')")
        + f' END AS "{path.rpartition(".")[2]}"'
        for path in paths
    )


STREAM_TOPIC_TABLES = f"""
SELECT topic,
       {_item_field("web_traffic", "DOUBLE", "lat", "lng")},
       {_item_field("web_traffic", "VARCHAR", "page", "geo.country")},
       {_item_field("twitter", "VARCHAR", "text")},
       {_item_field("twitter", "VARCHAR[]", "tags")},
       {_item_field("twitter", "VARCHAR", "place", "user.handle")},
       {_item_field("twitter", "BIGINT", "user.followers")},
       {_item_field("hackernews", "BIGINT", "rank")},
       {_item_field("hackernews", "VARCHAR", "title", "link")},
       {_item_field("sensors", "VARCHAR", "sensor_id")},
       {_item_field("sensors", "DOUBLE", "temperature", "humidity")},
       {_item_field("market_orders", "VARCHAR", "symbol")},
       {_item_field("market_orders", "DOUBLE", "bid_price")},
       {_item_field("market_orders", "BIGINT", "quantity")},
       {_item_field("market_orders", "VARCHAR", "trade_type")},
       {_item_field("sensors|market_orders", "BIGINT", "timestamp")}
FROM (WITH parsed AS (SELECT topic, try_cast(payload AS JSON) AS value FROM ({ROUTED})),
           elements AS (
               SELECT topic, unnest(list_append(json_extract(value, '$[*]'), value)) AS part
               FROM parsed)
      SELECT topic, to_json(fields) AS item FROM ({json_fields("elements", "part")}))
WHERE topic SIMILAR TO 'web_traffic|twitter|hackernews|sensors|market_orders'
"""

STREAM_SENSOR_WINDOWS = f"""
WITH readings AS (
    SELECT {json_field("sensor_id", "VARCHAR")} AS sensor_id,
           ({json_field("temperature", "U?BIGINT|DOUBLE")})::DOUBLE AS temperature,
           time_bucket(INTERVAL 15 MINUTE, published_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM ({json_fields("feed_messages", "payload")}) JOIN feed_routes USING (channel)
    WHERE topic = 'sensors'
)
SELECT sensor_id, window_start, count(*) AS readings, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
GROUP BY sensor_id, window_start
"""

STREAM_COMMENT_INGEST = f"SELECT {COMMENT_COLUMNS}, {YEAR} AS year FROM ({DELIVERED})"

STREAM_COUNTRY_TRAFFIC = f"""{STEPS}
SELECT date_trunc('hour', time) AS window_start, cca3, browser_family, count(*) AS requests,
       count(*) FILTER (response_code >= 400) AS errors,
       try_cast(sum(content_size) AS BIGINT) AS bytes
FROM requests WHERE time IS NOT NULL GROUP BY window_start, cca3, browser_family
"""

STREAM_VISITOR_SESSIONS = f"""{STEPS}
SELECT ip1, agent, min(time) AS session_start, max(time) AS session_end, count(*) AS requests
FROM ({numbered_sessions("described")}) GROUP BY ip1, agent, session
"""

IP_DIMENSION_REFRESH = f"""{STEPS}
SELECT ip1 AS ip, cca2, count(*) AS requests, min(time) AS first_seen, max(time) AS last_seen
FROM described WHERE ip1 IS NOT NULL GROUP BY ip1, cca2
"""

WEBLOG_DAILY_LOAD = f"""{STEPS}
SELECT time::DATE AS day, count(*) AS requests, count(DISTINCT (ip1, agent)) AS users,
       try_cast(sum(content_size) AS BIGINT) AS bytes, count(DISTINCT log_file) AS log_files
FROM requests GROUP BY day
"""
