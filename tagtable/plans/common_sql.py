"""Expressions and common table expressions (CTEs) shared by the reference SQL queries."""


def normalize_feed_key(did: str) -> str:
    return f"CASE WHEN contains({did}, '-') THEN upper({did}) ELSE {did} END"


def normalize_line_key(line: str) -> str:
    return normalize_feed_key(f"lower({line})")


def as_set(tags: str) -> str:
    return f"nullif(list_sort(list_distinct({tags})), []::VARCHAR[])"


def set_difference(left: str, right: str) -> str:
    return as_set(
        f"list_filter({left}, lambda x: NOT coalesce(list_contains({right}, x), false))"
    )


def is_uuid(text: str) -> str:
    return f"regexp_full_match({text}, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}')"


def replay_log(base_table: str, log: str, by: str = "") -> str:
    """Build a subquery that replays a log of (did, pos, op, tag, os) on top of ``base_table``.

    A tag is present if it was added and no later removal or overwrite dropped it. ``by`` lists additional key
    columns, each followed by a comma, to run an independent replay per group.
    """
    key_condition = " AND ".join(
        f"later.{name} = gain.{name}" for name in f"{by} did".replace(",", " ").split()
    )
    return f"""(
        WITH steps AS (
            SELECT {by} did, 0 AS pos, 'overwrite' AS op, tag, os FROM {base_table}
            UNION ALL SELECT {by} did, pos, op, tag, os FROM {log}),
        kept AS (
            SELECT {by} did, {as_set("list(t)")} AS tag
            FROM (SELECT {by} did, pos, unnest(tag) AS t FROM steps WHERE op <> 'remove') gain
            WHERE NOT EXISTS (FROM steps later WHERE {key_condition} AND later.pos > gain.pos AND later.op = 'overwrite')
              AND NOT EXISTS (
                FROM (SELECT {by} did, pos, unnest(tag) AS t FROM steps WHERE op = 'remove') later
                WHERE {key_condition} AND later.t = gain.t AND later.pos > gain.pos)
            GROUP BY {by} did)
        SELECT {by} did, tag, os
        FROM (SELECT {by} did, arg_max_null(os, pos)::INT AS os FROM steps GROUP BY {by} did)
        LEFT JOIN kept USING ({by} did))"""


OS_IN_RANGE = "os BETWEEN -2147483648 AND 2147483647"

STORED = f"stored AS (SELECT did, {as_set('tag')} AS tag, os FROM device_tags)"

EMPTY_DEVICES = "(SELECT did, tag, os FROM device_tags WHERE false)"

TAG_MEMBERSHIPS = (
    "holdings AS (SELECT did, os, unnest(list_distinct(tag)) AS tag FROM device_tags)"
)

RECORDS = f"""records AS (
    SELECT DISTINCT seq, run_id, seen_at, {normalize_feed_key("did")} AS did, tags, string_split(tags, ',') AS tag, os,
           CASE lower(op) WHEN 'add' THEN 'append' ELSE lower(op) END AS op
    FROM tag_feed WHERE did <> '')"""

MUTATIONS = f"""{RECORDS},
mutations AS (
    SELECT *, row_number() OVER (ORDER BY seq) AS pos FROM records
    WHERE {OS_IN_RANGE} AND op IN ('append', 'remove', 'overwrite'))"""

REQUESTS = f"requests AS (SELECT list_name, {normalize_line_key('line')} AS did FROM id_lines WHERE length(line) > 3)"

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
PARSED_LINES = r"""objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t]*\{')
                    AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                   THEN line END AS doc
    FROM feed_lines WHERE NOT regexp_full_match(line, '[ \t]*')),
members AS (
    SELECT *, doc ->> '$.did' AS did, doc ->> '$.tags' AS tags, TRY_CAST(doc ->> '$.os' AS INT) AS os,
           (doc -> '$.os')::VARCHAR AS os_text
    FROM objects),
parsed_lines AS (
    SELECT seq, run_id, line, did, tags, os, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc, '$.did') NOT IN ('VARCHAR', 'NULL') OR json_type(doc, '$.tags') NOT IN ('VARCHAR', 'NULL')
          OR NOT regexp_full_match(os_text, '-?[0-9]+|null') THEN 'bad_type'
        WHEN coalesce(did, '') = '' THEN 'no_did'
        WHEN os IS NULL AND os_text <> 'null' THEN 'os_range' END AS reason
    FROM members)"""

VALID_ENTRY = f"""kind = 'insert' AND {is_uuid("id")} AND coalesce({is_uuid("song_id")}, true)
    AND title IS NOT NULL AND album IS NOT NULL AND artist IS NOT NULL"""

ENTRIES = f"""entries AS (
    SELECT lower(id) AS id, title, album, artist, arg_max_null(lower(song_id), seq) AS song_id
    FROM playlist_writes WHERE {VALID_ENTRY} GROUP BY ALL)"""

LOOKUPS = "lookups AS (SELECT DISTINCT *, CASE WHEN ok THEN latency_ms END AS ms FROM lookup_log)"
