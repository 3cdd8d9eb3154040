"""Reference implementations of the web log queries in DuckDB SQL, over a snapshot's tables."""

import re

# The two line formats, defined independently of the parser's patterns as a cross-check.
_REQUEST = (
    r"(?P<ip_address>\S+) (?P<client_identd>\S+) (?P<user_id>\S+) "
    r"\[(?P<datetime>[\w:/]+\s[+-]\d{4})\]%s"
    r'"(?P<method>\S+) (?P<endpoint>\S+) (?P<protocol>\S+)" '
    r"(?P<response_code>\d{3}) (?P<content_size>\d+)"
)
SHORT_LINE = _REQUEST % " "
FULL_LINE = _REQUEST % "  " + (
    r' "(?P<referrer>.*)" "(?P<agent>.*)" (?P<duration>\S+) '
    r'"(?P<ip1>\S+), (?P<ip2>\S+), (?P<ip3>\S+), (?P<ip4>\S+)"'
)
_NUMBERS = {"response_code": "INTEGER", "content_size": "BIGINT"}

UTC_TIME = r"""
CASE WHEN regexp_full_match(datetime,
              '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d '
              || '[+-]((0\d|1[0-7])[0-5]\d|1800)')
          AND datetime[8:11] != '0000'
     THEN try_strptime(datetime[:20], '%d/%b/%Y:%H:%M:%S')
          - to_minutes(datetime[22:24]::INTEGER * 60 + (datetime[22] || datetime[25:26])::INTEGER)
END
"""


def _parsed_lines_sql(line_format: str) -> str:
    """Build SQL that parses each line into the format's columns and `time`, null if unmatched."""
    group_names = list(re.compile(line_format).groupindex)
    columns = ", ".join(
        f"try_cast(parts.{name} AS {_NUMBERS.get(name, 'VARCHAR')}) AS {name}"
        for name in group_names
    )
    pattern = f"'^{line_format}$'"
    return f"""
    SELECT *, {UTC_TIME} AS time FROM (
        SELECT line_id, log_file, line, {columns} FROM (
            SELECT *, CASE WHEN regexp_matches(line, {pattern})
                           THEN regexp_extract(line, {pattern}, {group_names})
                      END AS parts
            FROM access_lines))
    """


COUNTRY_CODE_SCAN = r"""
SELECT cells[1] AS cn, cells[2] AS cca2, cells[3] AS cca3 FROM (
    SELECT list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: nullif(
                   CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
           ) AS cells
    FROM country_lines WHERE regexp_matches(line, '\S'))
"""


def _family(kind: str) -> str:
    return f"""
    coalesce((SELECT min_by(family_name, rule_id) FROM agent_rules
              WHERE kind = '{kind}' AND regexp_matches(coalesce(agent, ''), regex)), 'Other')
    """


# Shared CTEs that turn raw lines into enriched requests, used by the queries below.
STEPS = rf"""
WITH log AS ({_parsed_lines_sql(FULL_LINE)}),
numbers AS (
    SELECT ip, CASE WHEN list_max(o) <= 255 THEN ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] END
               AS number
    FROM (SELECT DISTINCT ip1 AS ip,
                 CASE WHEN regexp_full_match(ip1, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
                      THEN split(ip1, '.')::BIGINT[] END AS o
          FROM log WHERE ip1 IS NOT NULL)
),
codes AS (
    SELECT ip, number, cca2 FROM numbers LEFT JOIN ip_ranges ON number BETWEEN ip_start AND ip_end
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY ip_start DESC) = 1
),
countries AS (
    SELECT *, true AS has_country FROM ({COUNTRY_CODE_SCAN})
    QUALIFY row_number() OVER (PARTITION BY cca2 ORDER BY cca3 NULLS LAST, cn NULLS LAST) = 1
),
agents AS (
    SELECT agent, {_family("browser")} AS browser_family, {_family("os")} AS os_family
    FROM (SELECT DISTINCT agent FROM log)
),
described AS (
    SELECT log.*, number, codes.cca2, cca3, cn, has_country, browser_family, os_family,
           split_part(endpoint, '?', 1) AS path,
           sha256(length(ip1) || ':' || ip1 || log.agent)[:32] AS visitor
    FROM log JOIN agents ON log.agent IS NOT DISTINCT FROM agents.agent
    LEFT JOIN codes ON ip = ip1 LEFT JOIN countries ON countries.cca2 = codes.cca2
),
requests AS (SELECT * FROM described WHERE has_country)
"""


def numbered_sessions(cte_name: str) -> str:
    """Build SQL that adds a per-visitor `session` number to a `STEPS` CTE's timestamped rows."""
    return f"""
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY visitor ORDER BY time, line_id)
              AS session
    FROM (SELECT *, epoch(time - lag(time) OVER (PARTITION BY visitor ORDER BY time, line_id))
                    AS pause
          FROM {cte_name} WHERE time IS NOT NULL)
    """


ACCESS_LOG_TABLE = (
    f"{STEPS} SELECT {', '.join(re.compile(FULL_LINE).groupindex)} FROM log"
)

ACCESS_LOG_SHORT_FORMAT = f"""
SELECT line_id, ip_address, client_identd, user_id, time AS datetime, method, endpoint, protocol,
       response_code, content_size
FROM ({_parsed_lines_sql(SHORT_LINE)}) WHERE ip_address IS NOT NULL
"""

ACCESS_LOG_PREVIEW = f"""{STEPS}
SELECT line_id, ip_address, datetime, method, endpoint, protocol, response_code, agent
FROM log ORDER BY line_id LIMIT 10
"""

ACCESS_LOG_QUARANTINE = rf"""{STEPS}
SELECT line_id, log_file,
       CASE WHEN NOT regexp_matches(line, '\S') THEN 'blank'
            WHEN regexp_full_match(line, '{SHORT_LINE}') THEN 'short_format'
            WHEN ip1 IS NULL THEN 'no_match'
            WHEN time IS NULL THEN 'bad_time'
            WHEN content_size IS NULL THEN 'bad_size'
            WHEN number IS NULL THEN 'not_ipv4' END AS reason,
       line
FROM described WHERE reason IS NOT NULL
"""

DISTINCT_IPS = f"{STEPS} SELECT ip FROM numbers"

DISTINCT_AGENTS = f"{STEPS} SELECT DISTINCT agent FROM log"

IP_COUNTRY_DIMENSION = f"{STEPS} SELECT ip, cca2 FROM codes"

IP_COUNTRY_JOIN = (
    f"{STEPS} SELECT ip, cca2, cca3, cn FROM codes JOIN countries USING (cca2)"
)

AGENT_DIMENSION = f"{STEPS} SELECT * FROM agents"

AGENTS_PER_BROWSER = (
    f"{STEPS} SELECT browser_family, count(*) AS agents FROM agents GROUP BY ALL"
)

WEBLOG_PREPARE_DIMENSIONS = f"""{STEPS}
SELECT 'ip' AS dimension, ip AS member, cca2, cca3, cn FROM codes JOIN countries USING (cca2)
UNION ALL BY NAME
SELECT 'agent' AS dimension, agent AS member, browser_family, os_family FROM agents
"""

_REQUEST_DETAILS = (
    "time AS datetime, browser_family, os_family, endpoint, referrer, method, response_code, "
    "content_size"
)

WEBLOG_ENRICH = (
    f"{STEPS} SELECT visitor AS user_id, cca3, {_REQUEST_DETAILS} FROM requests"
)

WEBLOG_ENRICH_KEEP_UNKNOWN = f"""{STEPS}
SELECT line_id, visitor AS user_id, cca2, cca3, cn, {_REQUEST_DETAILS}
FROM described WHERE ip1 IS NOT NULL
"""

WEBLOG_ENRICH_COVERAGE = f"""{STEPS}
SELECT log_file, count(*) AS lines, count(*) - count(ip1) AS unmatched,
       count(ip1) - count(cca2) AS no_code, count(cca2) - count(has_country) AS no_country,
       count(has_country) AS enriched,
       count(has_country) FILTER (browser_family = 'Other') AS unknown_browser,
       count(has_country) FILTER (os_family = 'Other') AS unknown_os
FROM described GROUP BY log_file
"""

WEBLOG_SQL_FUNCTIONS = f"""{STEPS}
SELECT line_id, cca2, browser_family, os_family, time AS datetime FROM described
"""


def _usage_sql(family_column: str, count: int) -> str:
    return f"""
    SELECT {family_column}, count(DISTINCT (ip1, agent)) AS users, count(*) AS events,
           row_number() OVER (ORDER BY users DESC, {family_column})::INTEGER AS position
    FROM requests GROUP BY {family_column} QUALIFY position <= {count}
    """


BROWSER_USAGE = STEPS + _usage_sql("browser_family", 10)

OS_USAGE = STEPS + _usage_sql("os_family", 10)

OS_USAGE_CSV_EXPORT = f"""{STEPS}
SELECT os_family, users::INTEGER AS users FROM ({_usage_sql("os_family", 100)})
"""

_PER_HOUR = (
    "SELECT hour(time)::INTEGER AS hour, count(*) AS events FROM requests GROUP BY ALL"
)
EVENTS_PER_HOUR = STEPS + _PER_HOUR

_PER_COUNTRY = (
    "SELECT cca3, count(DISTINCT (ip1, agent)) AS users FROM requests GROUP BY cca3"
)
USERS_PER_COUNTRY = STEPS + _PER_COUNTRY

WEBLOG_VISITOR_REPORTS = f"""{STEPS}
SELECT 'browser' AS report, browser_family AS label, users, events
FROM ({_usage_sql("browser_family", 10)})
UNION ALL SELECT 'os', os_family, users, NULL FROM ({_usage_sql("os_family", 10)})
UNION ALL SELECT 'hour', hour::VARCHAR, NULL, events FROM ({_PER_HOUR})
UNION ALL SELECT 'country', cca3, users, NULL FROM ({_PER_COUNTRY})
"""

AUDIENCE_CUBE = f"""{STEPS}
SELECT grouping(cca3, browser_family, os_family)::INTEGER AS rolled_up,
       cca3, browser_family, os_family, count(DISTINCT (ip1, agent)) AS users, count(*) AS events
FROM requests GROUP BY CUBE (cca3, browser_family, os_family) HAVING events > 0
"""

REFERRER_HOSTS = f"""{STEPS}
SELECT nullif(regexp_extract(lower(referrer), '^https?://([^/:?#]*)', 1), '') AS host,
       count(*) AS requests, count(DISTINCT (ip1, agent)) AS users
FROM requests GROUP BY host
"""

ENDPOINT_TRAFFIC = rf"""{STEPS}
SELECT path, method, count(*) AS requests,
       count(*) FILTER (response_code // 100 = 4) AS client_errors,
       count(*) FILTER (response_code // 100 = 5) AS server_errors,
       try_cast(sum(content_size) AS BIGINT) AS bytes,
       avg(CASE WHEN regexp_full_match(duration, '\d+(\.\d+)?') THEN duration::DOUBLE END)
           AS avg_seconds
FROM described WHERE ip1 IS NOT NULL GROUP BY path, method
"""

ERROR_SPIKES = f"""{STEPS},
hourly AS (
    SELECT date_trunc('hour', time) AS window_start, count(*) AS requests,
           count(*) FILTER (response_code // 100 = 5) AS server_errors
    FROM log WHERE time IS NOT NULL GROUP BY window_start
)
SELECT *, requests * (sum(server_errors) OVER week + 1) / (sum(requests) OVER week + 2) AS expected,
       (server_errors - expected) / sqrt(expected * (1 - expected / requests)) AS z_score
FROM hourly
WINDOW week AS (
    ORDER BY window_start RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY z_score >= 3.5
"""

_SESSIONS = f"""
SELECT ip1, agent, min(time) AS session_start, max(time) AS session_end, count(*) AS requests,
       first(path ORDER BY time, line_id) AS entry_path,
       last(path ORDER BY time, line_id) AS exit_path, cca3
FROM ({numbered_sessions("requests")}) GROUP BY ip1, agent, cca3, session
"""
VISITOR_SESSIONS = STEPS + _SESSIONS

SESSION_QUALITY_BY_COUNTRY = f"""{STEPS}
SELECT cca3, browser_family, count(*) AS sessions, count(DISTINCT (ip1, agent)) AS users,
       avg((requests = 1)::INTEGER) AS bounce_rate, avg(requests) AS avg_requests,
       avg(epoch(session_end) - epoch(session_start)) AS avg_seconds
FROM ({_SESSIONS}) JOIN agents USING (agent) GROUP BY cca3, browser_family
"""

LANDING_PAGES = f"""{STEPS}
SELECT entry_path, count(*) AS sessions, avg((requests = 1)::INTEGER) AS bounce_rate,
       avg(requests) AS avg_requests
FROM ({_SESSIONS}) GROUP BY entry_path
"""

CRAWLER_SUSPECTS = f"""{STEPS}
SELECT ip1, agent, count(*) AS requests, max(hours) AS most_hours_in_a_day,
       max(in_hour) AS most_requests_in_an_hour,
       max(hours) > 18 OR max(in_hour) > 120 AS is_suspect, browser_family, os_family
FROM (SELECT *, count(DISTINCT hour(time)) OVER (PARTITION BY visitor, time::DATE) AS hours,
             count(*) OVER (PARTITION BY visitor, date_trunc('hour', time)) AS in_hour
      FROM described WHERE time IS NOT NULL)
GROUP BY ip1, agent, browser_family, os_family
"""

PAGE_TRANSITIONS = f"""{STEPS}
SELECT from_path, to_path, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (SELECT lag(path) OVER (PARTITION BY visitor, session ORDER BY time, line_id) AS from_path,
             path AS to_path
      FROM ({numbered_sessions("requests")}))
WHERE from_path IS NOT NULL GROUP BY from_path, to_path
"""

VISITOR_FUNNEL = f"""{STEPS},
views AS (SELECT visitor, path, (time, line_id) AS turn FROM described WHERE time IS NOT NULL),
readers AS (FROM views WHERE path ^@ '/blog/'),
shoppers AS (
    FROM views view WHERE path ^@ '/product/'
    AND EXISTS (FROM readers WHERE visitor = view.visitor AND turn < view.turn)
),
members AS (
    FROM views view WHERE path ^@ '/signup'
    AND EXISTS (FROM shoppers WHERE visitor = view.visitor AND turn < view.turn)
)
SELECT 1 AS step, '/blog/' AS prefix, count(DISTINCT visitor) AS users FROM readers
UNION ALL SELECT 2, '/product/', count(DISTINCT visitor) FROM shoppers
UNION ALL SELECT 3, '/signup', count(DISTINCT visitor) FROM members
"""

VISITOR_RETENTION = f"""{STEPS}
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT visitor) AS users,
       users / first(users) OVER (PARTITION BY cohort_week ORDER BY week_offset) AS retention
FROM (SELECT visitor, date_trunc('week', time)::DATE AS week,
             min(week) OVER (PARTITION BY visitor) AS cohort_week
      FROM requests WHERE time IS NOT NULL)
GROUP BY cohort_week, week_offset
"""
