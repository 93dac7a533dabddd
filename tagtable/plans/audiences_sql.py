"""Reference SQL for the audience queries that have exact, deterministic results."""

from tagtable.plans.common_sql import TAG_MEMBERSHIPS, REQUESTS

SELECT_AUDIENCE = f"""
WITH {TAG_MEMBERSHIPS}
SELECT did, os FROM holdings
WHERE lower(did) NOT IN (SELECT lower(line) FROM id_lines WHERE list_name = 'optout' AND length(line) > 3)
GROUP BY ALL
HAVING bool_or(tag LIKE 'int:travel.%' OR tag LIKE 'int:autos.%') AND bool_or(tag IN ('spend:mid', 'spend:high'))
   AND NOT bool_or(tag = 'age:18-24')
"""

TAG_REACH_BY_OS = f"""
WITH {TAG_MEMBERSHIPS}, reach AS (SELECT tag, os, count(*) AS n_devices FROM holdings GROUP BY ALL)
SELECT *, (sum(n_devices) OVER (PARTITION BY tag))::BIGINT AS tag_devices,
       n_devices / (SELECT count(*) FROM device_tags WHERE device_tags.os IS NOT DISTINCT FROM reach.os) AS os_share
FROM reach
"""

_PAIRS = f"""{TAG_MEMBERSHIPS},
sized AS (SELECT did, tag, count(*) OVER (PARTITION BY tag) AS n FROM holdings),
pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b ON a.did = b.did AND a.tag < b.tag GROUP BY ALL HAVING n_both >= 5)"""

TAG_PAIR_OVERLAP = f"""
WITH {_PAIRS}
SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT did) FROM holdings) / (n_a * n_b) AS lift
FROM pairs
"""

TAG_FAMILIES = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other FROM pairs
    WHERE 5 * n_both >= n_a + n_b - n_both),
reached AS (
    SELECT tag AS origin, tag FROM holdings
    UNION SELECT origin, other FROM reached JOIN links USING (tag) WHERE origin < other)
SELECT tag, min(origin) AS family_tag, count(*) OVER (PARTITION BY min(origin)) AS family_size FROM reached GROUP BY tag
"""

_WALK_STEPS = ",\n".join(
    f"""shares_{step} AS (
        SELECT tag, sum(score / n_tags) / count(*) AS share FROM scores_{step} JOIN holdings USING (did) GROUP BY tag),
    scores_{step + 1} AS (
        SELECT did, is_seed, n_tags, 0.85 * sum(share) + 0.15 * any_value(scores_0.score) AS score
        FROM scores_0 JOIN holdings USING (did) JOIN shares_{step} USING (tag) GROUP BY ALL)"""
    for step in range(10)
)

AUDIENCE_WALK_SCORES = f"""
WITH {TAG_MEMBERSHIPS}, {REQUESTS},
nodes AS (
    SELECT did, did IN (SELECT did FROM requests WHERE list_name = 'list_02') AS is_seed, count(*) AS n_tags
    FROM holdings GROUP BY did),
scores_0 AS (SELECT *, CASE WHEN is_seed THEN 1 / count(*) FILTER (is_seed) OVER () ELSE 0 END AS score FROM nodes),
{_WALK_STEPS}
SELECT did, is_seed, score FROM scores_10
"""
