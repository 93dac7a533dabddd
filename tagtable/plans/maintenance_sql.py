"""Reference SQL for the table maintenance queries."""

from tagtable.plans.common_sql import (
    TAG_MEMBERSHIPS,
    RECORDS,
    REQUESTS,
    STORED,
    as_set,
    normalize_feed_key,
    normalize_line_key,
    set_difference,
)

EXPIRE_STALE_TAGS = f"""
WITH {STORED}, {RECORDS},
confirmed AS (
    SELECT did, flatten(list(tag)) AS recent FROM records
    WHERE op IN ('append', 'overwrite') AND seen_at >= TIMESTAMPTZ '2024-03-10 00:00:00+00' GROUP BY did),
judged AS (SELECT *, {set_difference("tag", "recent")} AS stale FROM stored LEFT JOIN confirmed USING (did))
SELECT did, {set_difference("tag", "stale")} AS tag, os, coalesce(len(stale), 0)::INT AS n_expired FROM judged
"""

PURGE_LISTED_DEVICES = f"""
WITH {STORED}
FROM stored WHERE lower(did) NOT IN (SELECT lower(line) FROM id_lines WHERE list_name = 'optout' AND length(line) > 3)
"""

REPLACE_TAG_AUDIENCES = f"""
WITH {STORED}, {TAG_MEMBERSHIPS}, {REQUESTS},
defined AS (
    SELECT DISTINCT list_name, 'cmp:00' || list_name[6:] AS tag FROM id_lines
    WHERE regexp_full_match(list_name, 'list_[0-9][0-9]')),
assigned AS (
    SELECT did, {as_set("list(tag)")} AS new_tags
    FROM (SELECT did, tag FROM holdings ANTI JOIN defined USING (tag)
          UNION SELECT did, tag FROM requests JOIN defined USING (list_name))
    GROUP BY did)
SELECT did, new_tags AS tag, os, coalesce(len({set_difference("new_tags", "stored.tag")}), 0)::INT AS n_gained,
       coalesce(len({set_difference("stored.tag", "new_tags")}), 0)::INT AS n_lost
FROM stored LEFT JOIN assigned USING (did)
"""

MERGE_TAG_SPELLINGS = f"""
WITH {TAG_MEMBERSHIPS},
spelled AS (SELECT did, tag AS old_tag, trim(tag, ' ' || chr(9)) AS spelling FROM holdings),
standards AS (
    SELECT spelling, first(spelling) OVER (
        PARTITION BY lower(spelling) ORDER BY count(DISTINCT did) DESC, spelling DESC) AS new_tag
    FROM spelled WHERE spelling <> '' GROUP BY spelling)
SELECT did, {as_set("list(new_tag)")} AS tag, os, (count(*) FILTER (old_tag IS DISTINCT FROM new_tag))::INT AS n_changed
FROM device_tags LEFT JOIN spelled USING (did) LEFT JOIN standards USING (spelling) GROUP BY did, os
"""

MERGE_CASE_VARIANTS = f"""
SELECT new_key AS did, {as_set("flatten(list(tag))")} AS tag,
       coalesce(max(os) FILTER (old_key = new_key), max(os)) AS os, count(*)::INT AS n_merged
FROM (SELECT did AS old_key, {normalize_line_key("did")} AS new_key, tag, os FROM device_tags) GROUP BY new_key
"""

_LEGACY = f"legacy AS (SELECT did, {normalize_feed_key('did')} AS key, string_split(tag, ',') AS tag, os FROM legacy_tags)"

MIGRATE_LEGACY_TAGS = f"""
WITH {_LEGACY}
SELECT did, {as_set("flatten(list(tag))")} AS tag, coalesce(max(os) FILTER (is_stored), max(os)) AS os
FROM (SELECT did, tag, os, true AS is_stored FROM device_tags
      UNION ALL SELECT key, tag, os, false FROM legacy WHERE key <> '')
GROUP BY did
"""

RECONCILE_LEGACY_TAGS = f"""
WITH {STORED}, {_LEGACY}
SELECT legacy.did, CASE
    WHEN stored.did IS NULL THEN 'missing'
    WHEN {as_set("legacy.tag")} IS NOT DISTINCT FROM stored.tag AND legacy.os IS NOT DISTINCT FROM stored.os THEN 'same'
    ELSE 'different' END AS status,
    {set_difference("legacy.tag", "stored.tag")} AS only_legacy, {set_difference("stored.tag", "legacy.tag")} AS only_current
FROM legacy LEFT JOIN stored ON key = stored.did
"""

UNREACHABLE_DEVICES = f"""
WITH {STORED}, keyed AS (SELECT *, {normalize_line_key("did")} AS lookup_key FROM stored)
SELECT did, lookup_key, CASE WHEN length(did) <= 3 THEN 'short' ELSE 'case' END AS reason,
       EXISTS (FROM stored WHERE stored.did = keyed.lookup_key AND stored.did <> keyed.did) AS shadowed,
       coalesce(len(tag), 0)::INT AS n_tags
FROM keyed WHERE length(did) <= 3 OR did <> lookup_key
"""

TAG_SET_SIZE_PROFILE = f"""
WITH {STORED},
sized AS (
    SELECT did, coalesce(len(tag), 0) AS n, list_sum(list_transform(tag, lambda t: strlen(t))) AS bytes FROM stored)
SELECT (CASE WHEN n = 0 THEN 0 ELSE 2 ** floor(log2(n)) END)::INT AS size_floor, count(*) AS n_devices,
       sum(n)::BIGINT AS n_tags, coalesce(sum(bytes), 0)::BIGINT AS tag_bytes, max(n)::INT AS max_tags,
       first(did ORDER BY n DESC, did) AS largest_did
FROM sized GROUP BY size_floor
"""

EXPORT_TABLE_AS_FEED = f"WITH {STORED} SELECT did, array_to_string(tag, ',') AS tags, os::BIGINT AS os FROM stored"
