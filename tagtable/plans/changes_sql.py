"""Reference SQL for the change queries."""

from tagtable.plans.common_sql import (
    TAG_MEMBERSHIPS,
    MUTATIONS,
    EMPTY_DEVICES,
    STORED,
    as_set,
    replay_log,
    set_difference,
)

COMPACT_MUTATION_LOG = f"""
WITH {MUTATIONS},
per_device AS (SELECT did, bool_or(op = 'overwrite') AS replaces, max(seq) AS last_seq FROM mutations GROUP BY did),
removed AS (
    SELECT did, {as_set("list(t)")} AS tags FROM (
        SELECT did, t FROM (SELECT did, seq, op, unnest(tag) AS t FROM mutations)
        GROUP BY ALL HAVING arg_max(op, seq) = 'remove')
    GROUP BY did)
SELECT did, replaces, tag AS add_tags, CASE WHEN NOT replaces THEN removed.tags END AS remove_tags, os, last_seq
FROM per_device JOIN {replay_log(EMPTY_DEVICES, "mutations")} USING (did) LEFT JOIN removed USING (did)
"""

TABLE_CHANGE_FEED = f"""
WITH {STORED}, {MUTATIONS}, loaded AS {replay_log("stored", "mutations")}
SELECT did, CASE WHEN stored.did IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
       {set_difference("loaded.tag", "stored.tag")} AS added, {set_difference("stored.tag", "loaded.tag")} AS removed,
       stored.os AS old_os, loaded.os AS new_os
FROM loaded LEFT JOIN stored USING (did)
WHERE stored.did IS NULL OR loaded.tag IS DISTINCT FROM stored.tag OR loaded.os IS DISTINCT FROM stored.os
"""

ROLL_BACK_PROVIDER = f"""
WITH {STORED}, {MUTATIONS},
others AS (FROM mutations WHERE run_id NOT IN (SELECT run_id FROM load_runs WHERE provider = 'provider_c')),
actual AS {replay_log("stored", "mutations")}, wanted AS {replay_log("stored", "others")}
SELECT did, CASE WHEN wanted.did IS NULL THEN 'delete' ELSE 'overwrite' END AS correction, wanted.tag, wanted.os
FROM actual LEFT JOIN wanted USING (did)
WHERE wanted.did IS NULL OR actual.tag IS DISTINCT FROM wanted.tag OR actual.os IS DISTINCT FROM wanted.os
"""

TAG_MEMBERSHIP_HISTORY = f"""
WITH {MUTATIONS},
mentions AS (SELECT DISTINCT did, seq, op, unnest(tag) AS tag FROM mutations)
SELECT gain.did, gain.tag, min(gain.seq) AS from_seq, least(removal.seq, overwrite.seq) AS to_seq
FROM (FROM mentions WHERE op <> 'remove') gain
ASOF LEFT JOIN (FROM mentions WHERE op = 'remove') removal
  ON gain.did = removal.did AND gain.tag = removal.tag AND gain.seq < removal.seq
ASOF LEFT JOIN (
    SELECT did, known.tag, seq FROM (SELECT DISTINCT did, tag FROM mentions) known JOIN mutations USING (did)
    WHERE op = 'overwrite' AND NOT coalesce(list_contains(mutations.tag, known.tag), false)) overwrite
  ON gain.did = overwrite.did AND gain.tag = overwrite.tag AND gain.seq < overwrite.seq
GROUP BY gain.did, gain.tag, to_seq
"""

_BY_RUN_START = """dated AS (
    SELECT did, op, tag, os, started_at, make_timestamp(epoch_us(started_at))::DATE AS run_day,
           row_number() OVER (ORDER BY started_at, seq) AS pos
    FROM mutations JOIN load_runs USING (run_id))"""

DAILY_AUDIENCE_SIZE = f"""
WITH {STORED}, {MUTATIONS}, {TAG_MEMBERSHIPS}, {_BY_RUN_START},
moments AS (SELECT DISTINCT did, unnest([run_day, run_day + 1]) AS midnight FROM dated),
stored_then AS (FROM moments JOIN stored USING (did)),
log_until AS (FROM moments JOIN dated USING (did) WHERE run_day < midnight),
states AS {replay_log("stored_then", "log_until", by="midnight,")},
compared AS (
    SELECT run_day, {set_difference("closing.tag", "opening.tag")} AS gained,
           {set_difference("opening.tag", "closing.tag")} AS lost
    FROM (SELECT DISTINCT did, run_day FROM dated) touched
    JOIN states closing ON closing.did = touched.did AND closing.midnight = run_day + 1
    LEFT JOIN states opening ON opening.did = touched.did AND opening.midnight = run_day),
moves AS (
    SELECT run_day AS load_day, tag, count(*) FILTER (is_gain) AS n_gained, count(*) FILTER (NOT is_gain) AS n_lost
    FROM (SELECT run_day, unnest(gained) AS tag, true AS is_gain FROM compared
          UNION ALL SELECT run_day, unnest(lost), false FROM compared)
    GROUP BY ALL)
SELECT moves.*, (coalesce(n, 0) + sum(n_gained - n_lost) OVER (PARTITION BY tag ORDER BY load_day))::BIGINT AS n_devices
FROM moves LEFT JOIN (SELECT tag, count(*) AS n FROM holdings GROUP BY tag) USING (tag)
"""

LOOKUP_AS_OF_REQUEST = f"""
WITH {STORED}, {MUTATIONS}, {_BY_RUN_START},
asked AS (
    SELECT DISTINCT request_id, did,
           coalesce((SELECT max(started_at) FROM load_runs WHERE started_at <= ts), '-infinity') AS as_of
    FROM lookup_log),
moments AS (SELECT DISTINCT did, as_of FROM asked),
stored_then AS (FROM moments JOIN stored USING (did)),
log_until AS (FROM moments JOIN dated USING (did) WHERE started_at <= as_of),
states AS {replay_log("stored_then", "log_until", by="as_of,")}
SELECT request_id, did, states.did IS NOT NULL AS found, coalesce(len(tag), 0)::INT AS n_tags
FROM asked LEFT JOIN states USING (did, as_of)
"""

MAINTAIN_TAG_INDEX = f"""
WITH {STORED}, {MUTATIONS}, {TAG_MEMBERSHIPS}
SELECT tag, did, holdings.did IS NULL AS is_new
FROM (SELECT did, unnest(tag) AS tag FROM {replay_log("stored", "mutations")}) LEFT JOIN holdings USING (did, tag)
"""
