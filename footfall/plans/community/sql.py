"""Reference DuckDB SQL defining the expected community query results over a snapshot's tables."""

from footfall.plans.comments.sql import CREATED

# CTEs shared by the queries below: the latest version of each comment and tables derived from it.
STEPS = r"""
WITH RECURSIVE latest AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
links AS (
    SELECT reply.id, parent.id AS parent
    FROM latest reply JOIN latest parent ON reply.parent_id = 't1_' || parent.id
),
rooted AS (
    SELECT id, id AS root_id, 0 AS depth, coalesce(starts_with(parent_id, 't3_'), false) AS anchored
    FROM latest ANTI JOIN links USING (id)
    UNION ALL
    SELECT links.id, root_id, depth + 1, anchored FROM rooted JOIN links ON parent = rooted.id
),
members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS size
    FROM latest WHERE subreddit IS NOT NULL AND author != '[deleted]' GROUP BY subreddit, author
),
pairs AS (
    SELECT a.subreddit AS a, b.subreddit AS b, count(*) AS shared,
           a.size + b.size - count(*) AS either
    FROM members a JOIN members b USING (author)
    GROUP BY a.subreddit, b.subreddit, a.size, b.size HAVING shared >= 3
)
"""

REPLY_RATE_BY_CONTROVERSIALITY = f"""{STEPS}
SELECT subreddit, controversiality, count(DISTINCT latest.id) AS num_comments,
       count(DISTINCT parent) AS answered, count(parent) AS replies,
       answered / num_comments AS reply_rate
FROM latest LEFT JOIN links ON parent = latest.id GROUP BY subreddit, controversiality
"""

FIRST_REPLY_DELAY = f"""{STEPS},
dated AS (SELECT id, parent_id, subreddit, epoch({CREATED}) AS written FROM latest)
SELECT subreddit, count(*) AS answered, avg(wait) AS avg_seconds,
       avg((wait <= 3600)::INTEGER) AS within_an_hour
FROM (SELECT asked.subreddit, min(reply.written - asked.written) AS wait
      FROM dated asked JOIN dated reply ON reply.parent_id = 't1_' || asked.id
      GROUP BY asked.id, asked.subreddit)
WHERE wait >= 0 GROUP BY subreddit
"""

THREAD_SUMMARY = f"""{STEPS}
SELECT link_id, count(*) AS num_comments, count(*) FILTER (parent_id = link_id) AS top_level,
       count(*) FILTER (controversiality = 1) AS controversial,
       count(DISTINCT nullif(author, '[deleted]')) AS authors,
       min({CREATED}) AS first_at, max({CREATED}) AS last_at,
       first(id ORDER BY score DESC NULLS LAST, id) AS best_id
FROM latest WHERE link_id IS NOT NULL GROUP BY link_id
"""

COMMENT_THREAD_DEPTH = f"""{STEPS}
SELECT id, root_id, depth, coalesce(anchored, false) AS anchored
FROM latest LEFT JOIN rooted USING (id)
"""

COMMENT_DESCENDANTS = f"""{STEPS},
ancestry AS (
    SELECT id, 0 AS steps FROM rooted
    UNION ALL
    SELECT parent, steps + 1 FROM ancestry JOIN links USING (id)
)
SELECT id, count(*) FILTER (steps = 1) AS direct_replies, count(*) - 1 AS descendants,
       max(steps) AS height
FROM ancestry GROUP BY id
"""

COMMUNITY_OVERLAP = f"""{STEPS}
SELECT a AS subreddit_a, b AS subreddit_b, shared AS shared_authors, shared / either AS jaccard
FROM pairs WHERE a < b
"""

COMMUNITY_CLUSTERS = f"""{STEPS},
reachable AS (
    SELECT subreddit, subreddit AS other FROM latest WHERE subreddit IS NOT NULL
    UNION
    SELECT subreddit, b FROM reachable JOIN pairs ON a = other AND 10 * shared >= either
)
SELECT subreddit, min(other) AS cluster, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reachable GROUP BY subreddit
"""

COMMUNITY_MIGRATION = f"""{STEPS},
mains AS (
    SELECT author, year, first(subreddit ORDER BY comments DESC, subreddit) AS subreddit
    FROM (SELECT author, year({CREATED})::INTEGER AS year, subreddit, count(*) AS comments
          FROM latest WHERE author != '[deleted]' AND subreddit IS NOT NULL GROUP BY ALL)
    GROUP BY author, year
)
SELECT now.year, before.subreddit AS from_subreddit, now.subreddit AS to_subreddit,
       count(*) AS authors
FROM mains now JOIN mains before ON now.author = before.author AND now.year = before.year + 1
WHERE now.subreddit != before.subreddit GROUP BY ALL
"""

COMMUNITY_TERMS = rf"""{STEPS},
usage AS (
    SELECT subreddit, term, count(*) AS occurrences
    FROM (SELECT subreddit, unnest(regexp_extract_all(lower(body), '\p{{L}}{{3,}}')) AS term
          FROM latest WHERE subreddit IS NOT NULL AND body != '[deleted]')
    GROUP BY subreddit, term
),
weighted AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT subreddit) FROM usage)
                               / count(*) OVER (PARTITION BY term)) AS weight
    FROM usage
)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY round(weight, 6) DESC, term)::INTEGER
           AS position,
       term, occurrences, weight
FROM weighted QUALIFY position <= 10
"""

RISING_TERMS = rf"""{STEPS},
texts AS (
    SELECT id, body, year({CREATED})::INTEGER AS year, count(*) OVER (PARTITION BY year) AS total
    FROM latest WHERE body != '[deleted]'
),
shares AS (
    SELECT year, term, count(DISTINCT id) / total AS share
    FROM (SELECT *, unnest(regexp_extract_all(lower(body), '\p{{L}}{{3,}}')) AS term FROM texts)
    GROUP BY year, term, total
),
changes AS (
    SELECT now.*, coalesce(before.share, 0) AS previous_share
    FROM shares now LEFT JOIN shares before ON (now.term, now.year) = (before.term, before.year + 1)
    WHERE now.year - 1 IN (SELECT year FROM texts)
)
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY previous_share - share, term)::INTEGER
           AS position,
       term, share, previous_share
FROM changes WHERE share > previous_share QUALIFY position <= 10
"""
