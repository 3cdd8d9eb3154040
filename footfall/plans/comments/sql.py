"""Reference DuckDB SQL defining the expected comment query results over a snapshot's tables."""

COMMENT_COLUMNS = (
    "id, link_id, parent_id, author, subreddit, created_utc, retrieved_on, score, "
    "controversiality, body"
)
CREATED = """
CASE WHEN regexp_full_match(created_utc, '[0-9]{1,10}')
     THEN make_timestamp(created_utc::BIGINT * 1000000) END
"""
YEAR = f"year({CREATED})::INTEGER"
DATED_COMMENTS = f"SELECT *, {CREATED} AS created, {YEAR} AS year FROM forum_comments"


def json_fields(relation: str, text: str) -> str:
    """Build SQL selecting rows where `text` is a JSON object, parsed into a `fields` map."""
    return rf"""
    SELECT *, map_from_entries(list_filter(entries, lambda entry, place: NOT list_contains(
                  list_transform(entries[place + 1:], lambda later: later.key), entry.key)))
              AS fields
    FROM (SELECT *, list_transform(list_zip(json_keys(object), json_extract(object, '$.*')),
                                   lambda pair: {{'key': pair[1], 'value': pair[2]}}) AS entries
          FROM (SELECT *, CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
                               THEN {text} END AS object FROM {relation})
          WHERE object IS NOT NULL)
    """


def json_field(name: str, type_pattern: str) -> str:
    """Build SQL extracting a `json_fields` field as text if its type matches `type_pattern`."""
    value = f"fields['{name}']"
    return f"CASE WHEN json_type({value}) SIMILAR TO '{type_pattern}' THEN {value} ->> '$' END"


def records(lines: str) -> str:
    """Build SQL parsing JSON lines into comment columns, keeping only records with an id."""
    string_fields = ("id", "link_id", "parent_id", "author", "subreddit", "body")
    integer_fields = ("retrieved_on", "score", "controversiality")
    columns = [
        *(f"{json_field(name, 'VARCHAR')} AS {name}" for name in string_fields),
        *(
            f"try_cast({json_field(name, 'U?BIGINT')} AS BIGINT) AS {name}"
            for name in integer_fields
        ),
        f"{json_field('created_utc', 'VARCHAR|U?BIGINT')} AS created_utc",
    ]
    parsed = f"SELECT *, {', '.join(columns)} FROM ({json_fields(lines, 'line')})"
    return f"SELECT * FROM ({parsed}) WHERE id IS NOT NULL"


DELIVERED = records("comment_lines")

COMMENTS_JSON_TO_PARQUET = f"SELECT {COMMENT_COLUMNS} FROM ({DELIVERED})"

JSON_SCHEMA_INFERENCE = f"""
WITH entries AS (
    SELECT unnest(map_entries(fields), recursive := true)
    FROM ({json_fields("comment_lines", "line")})
), kinds AS (
    SELECT key AS field, nullif(json_type(value), 'NULL') AS kind, value FROM entries
)
SELECT field,
       CASE WHEN bool_and(kind LIKE '%BIGINT' AND try_cast(value::VARCHAR AS BIGINT) IS NOT NULL)
                 FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       count(kind) AS filled
FROM kinds GROUP BY field
"""

COMMENT_DELIVERY_AUDIT = rf"""
WITH records AS (
    SELECT line_id, id, {CREATED} IS NULL AS bad_time,
           line_id > min(line_id) OVER (PARTITION BY id) AS repeated
    FROM ({DELIVERED})
), objects AS (SELECT line_id, object FROM ({json_fields("comment_lines", "line")}))
SELECT src_file, count(*) AS lines,
       count(*) FILTER (NOT regexp_matches(line, '\S')) AS blank,
       count(*) FILTER (regexp_matches(line, '\S') AND object IS NULL) AS malformed,
       count(object) - count(id) AS no_id,
       count(id) AS records,
       count(*) FILTER (bad_time) AS bad_time,
       count(*) FILTER (repeated) AS repeated
FROM comment_lines LEFT JOIN objects USING (line_id) LEFT JOIN records USING (line_id)
GROUP BY src_file
"""

DATASET_ROW_COUNTS = r"""
SELECT 'json' AS dataset, count(*) AS row_count FROM comment_lines WHERE regexp_matches(line, '\S')
UNION ALL
SELECT 'parquet', count(*) FROM forum_comments
"""

COMMENTS_PARTITION_BY_YEAR = f"SELECT {COMMENT_COLUMNS}, year FROM ({DATED_COMMENTS})"

COMMENTS_SINGLE_YEAR = f"{COMMENTS_PARTITION_BY_YEAR} WHERE year = 2012"

UNION_YEARS = " UNION ALL ".join(
    f"{COMMENTS_PARTITION_BY_YEAR} WHERE year = {year}" for year in (2010, 2011, 2012)
)

COMMENTS_YEAR_VIEWS = f"""
SELECT 'comments_' || year AS view_name, year, count(*) AS row_count
FROM ({DATED_COMMENTS}) WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT 'comments_all', NULL, count(*) FROM forum_comments
"""

COMMENTS_UPSERT = f"""
WITH versions AS (
    SELECT {COMMENT_COLUMNS}, true AS is_stored, NULL AS line_id FROM forum_comments
    UNION ALL
    SELECT {COMMENT_COLUMNS}, false, line_id FROM ({DELIVERED})
)
SELECT {COMMENT_COLUMNS}, {YEAR} AS year,
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, is_stored DESC, line_id DESC) = 1
"""

COMMENTS_YEAR_BACKFILL = f"""
SELECT year, count(*) AS num_comments, count(DISTINCT id) AS distinct_ids,
       try_cast(sum(score) AS BIGINT) AS score_sum
FROM (SELECT id, score, year FROM ({DATED_COMMENTS}) WHERE year IS DISTINCT FROM 2014
      UNION ALL
      SELECT id, score, 2014 FROM ({DELIVERED}) WHERE {YEAR} = 2014)
GROUP BY year
"""

COMMENTS_COMPACTION = f"""
SELECT year, count(*) AS num_comments, count(DISTINCT id) AS distinct_ids,
       try_cast(sum(score) AS BIGINT) AS score_sum
FROM ({DATED_COMMENTS}) GROUP BY year
"""

COMMENTS_PER_YEAR = (
    f"SELECT year, count(*) AS num_comments FROM ({DATED_COMMENTS}) GROUP BY year"
)

COMMENTS_PER_WEEKDAY = f"""
SELECT dayname(created) AS day, count(*) AS counts,
       row_number() OVER (ORDER BY counts, day)::INTEGER AS position
FROM ({DATED_COMMENTS}) WHERE year = 2014 GROUP BY day
"""

PACIFIC_COMMENTS = f"""
SELECT *, timezone('America/Los_Angeles', timezone('UTC', created)) AS local,
       dayname(local) AS day, strftime(local, '%-I %p') AS hour
FROM ({DATED_COMMENTS}) WHERE year = 2014
"""

BEST_TIME_SLOTS = f"""
SELECT day, hour, dayofweek(local)::INTEGER AS day_number, hour(local)::INTEGER AS hour_number,
       count(*) FILTER (score >= 1000) AS score_gt_1k
FROM ({PACIFIC_COMMENTS}) GROUP BY ALL
"""

BEST_TIME_TO_COMMENT = f"SELECT day, hour, score_gt_1k FROM ({BEST_TIME_SLOTS})"

BEST_TIME_MELTED = f"""
SELECT day, hour, 'score_gt_1k' AS variable, score_gt_1k AS value,
       day_number + 1 AS day_position, 24 - hour_number AS hour_position
FROM ({BEST_TIME_SLOTS})
"""

BEST_TIME_PER_COMMUNITY = f"""
SELECT subreddit, day, hour, count(*) FILTER (score >= 1000) AS score_gt_1k,
       count(*) AS num_comments
FROM ({PACIFIC_COMMENTS}) WHERE subreddit IS NOT NULL
GROUP BY subreddit, day, hour HAVING score_gt_1k > 0
QUALIFY row_number() OVER (
    PARTITION BY subreddit ORDER BY score_gt_1k DESC, min(dayofweek(local)), min(hour(local))) = 1
"""

_HOUR_CELLS = ", ".join(
    f"max(score_gt_1k) FILTER (hour_number = {hour}) AS h_{hour % 12 or 12}{'ap'[hour // 12]}m"
    for hour in range(24)
)
WEEKDAY_HOUR_MATRIX = f"""
SELECT dayname(DATE '2014-01-05' + n::INTEGER) AS day, n::INTEGER + 1 AS position, {_HOUR_CELLS}
FROM range(7) days(n) LEFT JOIN ({BEST_TIME_SLOTS}) ON day_number = n GROUP BY n
"""

_DAY_CELLS = ", ".join(
    f"max(score_gt_1k) FILTER (lower(day) = '{day}') AS {day}"
    for day in (
        "sunday",
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
    )
)
HOUR_WEEKDAY_MATRIX = f"""
SELECT strftime(make_timestamp(n * 3600000000), '%-I %p') AS hour, n::INTEGER + 1 AS position,
       {_DAY_CELLS}
FROM range(24) hours(n) LEFT JOIN ({BEST_TIME_SLOTS}) ON hour_number = n GROUP BY n
"""

LENGTH_BY_SCORE = f"""
SELECT score, avg(length(body)) AS avg_comment_length,
       stddev_samp(length(body)) / sqrt(count(*)) AS se_comment_length, count(*) AS num_comments
FROM ({DATED_COMMENTS}) WHERE year BETWEEN 2010 AND 2012 AND score BETWEEN -200 AND 2000
GROUP BY score
"""

TOP_COMMUNITIES = f"""
SELECT subreddit, count(*) AS num_comments,
       row_number() OVER (ORDER BY num_comments DESC, subreddit NULLS FIRST)::INTEGER AS position
FROM ({DATED_COMMENTS}) WHERE year = 2014 GROUP BY subreddit QUALIFY position <= 20
"""

COMMUNITY_YEARLY_RANKS = f"""
WITH ranks AS (
    SELECT year,
           row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, subreddit)::INTEGER
               AS position,
           subreddit, count(*) AS num_comments,
           count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
    FROM ({DATED_COMMENTS}) WHERE year IS NOT NULL AND subreddit IS NOT NULL
    GROUP BY year, subreddit
)
SELECT ranks.*, earlier.position AS previous_position
FROM ranks LEFT JOIN ranks earlier
     ON earlier.year = ranks.year - 1 AND earlier.subreddit = ranks.subreddit
WHERE ranks.position <= 20
"""

COMMENT_REPORTS = f"""
SELECT 'comments_per_year' AS report, year::VARCHAR AS label, num_comments::DOUBLE AS value
FROM ({COMMENTS_PER_YEAR})
UNION ALL SELECT 'comments_per_weekday', day, counts FROM ({COMMENTS_PER_WEEKDAY})
UNION ALL SELECT 'best_time_to_comment', day || ' ' || hour, score_gt_1k FROM ({BEST_TIME_SLOTS})
UNION ALL SELECT 'length_by_score', score::VARCHAR, avg_comment_length FROM ({LENGTH_BY_SCORE})
UNION ALL SELECT 'top_communities', subreddit, num_comments FROM ({TOP_COMMUNITIES})
"""
