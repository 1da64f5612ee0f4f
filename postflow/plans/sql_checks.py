"""Plain-SQL statements of what the jobs compute.

Each constant restates one job's result as a DuckDB SQL query over the input
tables registered as views under their own names (``topic_messages``,
``ingest_requests``, ``archive_objects``, ``serving_posts``,
``offset_commits``). They are written independently of the DataFrame code,
from the rules alone, and the test suite compares every job with its
statement. Jobs whose result is not fixed by plain rules (estimates, side
effects with assigned times, inferred schemas) have none.
"""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------

# JSON text of a payload and whether it is one JSON object.
_PAYLOAD_CTE = r"""
src AS (
  SELECT partition, "offset", "timestamp", value, TRY(decode(value)) AS p
  FROM topic_messages
),
obj AS (
  SELECT *, CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' ELSE false END AS is_obj
  FROM src
)"""


def _text(doc: str, field: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string({doc}, '$.{field}') END AS {field}"


def _int(doc: str, field: str) -> str:
    return (
        f"CASE WHEN is_obj THEN CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS BIGINT) END END AS {field}"
    )


_STREAM_FIELDS = (
    "index", "unique_id", "title", "description", "follower_count", "tag_list", "poster_name",
    "is_image_or_video", "image_src", "downloaded", "save_location", "category",
)
_RAW_FIELDS = (
    "category", "index", "unique_id", "title", "description", "follower_count", "tag_list",
    "is_image_or_video", "image_src", "downloaded", "save_location",
)


def _fields(doc: str, fields) -> str:
    return ",\n    ".join(_int(doc, f) if f in ("index", "downloaded") else _text(doc, f) for f in fields)


PARSED_CTE = (
    "WITH"
    + _PAYLOAD_CTE
    + ",\nparsed AS (\n  SELECT partition, \"offset\", \"timestamp\",\n    "
    + _fields("p", _STREAM_FIELDS)
    + "\n  FROM obj\n)"
)


def compat_count(c: str) -> str:
    """The historical 32-bit count reading of text column ``c``."""
    r = (
        f"(CASE WHEN {c} LIKE '%k' THEN replace({c}, 'k', '000') "
        f"WHEN {c} LIKE '%M' THEN replace({c}, 'M', '000000') "
        f"WHEN {c} LIKE '%B' THEN replace({c}, 'B', '000000000') END)"
    )
    return (
        rf"(CASE WHEN regexp_full_match({r}, '\s*[+-]?[0-9]*(\.[0-9]*)?') "
        rf"THEN TRY_CAST(regexp_replace({r}, '^\s*([+-]?)([0-9]*)(\.[0-9]*)?$', '\10\2') AS INTEGER) END)"
    )


def exact_count(c: str) -> str:
    """The lossless 64-bit count reading of text column ``c``."""
    t = f"upper(trim({c}))"
    zeros = f"(CASE right({t}, 1) WHEN 'K' THEN 3 WHEN 'M' THEN 6 WHEN 'B' THEN 9 ELSE 0 END)"
    return (
        rf"(CASE WHEN regexp_full_match({t}, '[0-9]+(\.[0-9]+)?[KMB]?') THEN TRY_CAST("
        rf"regexp_extract({t}, '^([0-9]+)', 1) || rpad(regexp_extract({t}, '\.([0-9]+)', 1), {zeros}, '0')"
        rf" AS BIGINT) END)"
    )


def _clean_select(follower_sql: str) -> str:
    return f"""
    TRY_CAST("index" AS INTEGER) AS ind,
    NULLIF(unique_id, '') AS unique_id,
    NULLIF(NULLIF(title, 'No Title Data Available'), '') AS title,
    NULLIF(NULLIF(description, 'No description available Story format'), '') AS description,
    {follower_sql} AS follower_count,
    NULLIF(tag_list, '') AS tag_list,
    NULLIF(is_image_or_video, '') AS is_image_or_video,
    NULLIF(NULLIF(image_src, 'Image src error.'), '') AS image_src,
    TRY_CAST(downloaded AS INTEGER) AS downloaded,
    NULLIF(replace(save_location, 'Local save in ', ''), '') AS save_location,
    NULLIF(category, '') AS category"""


_COMPAT_CLEAN = _clean_select(compat_count("NULLIF(follower_count, 'User Info Error')"))
_EXACT_CLEAN = _clean_select(exact_count("NULLIF(follower_count, 'User Info Error')"))

CLEANED_CTE = (
    PARSED_CTE
    + ",\ncleaned AS (\n  SELECT partition, \"offset\", \"timestamp\","
    + _COMPAT_CLEAN
    + "\n  FROM parsed\n)"
)

_SERVING = (
    "ind, unique_id, title, description, follower_count, tag_list, is_image_or_video, "
    "image_src, downloaded, save_location, category"
)

# --- topic records ----------------------------------------------------------

PARSED_PAYLOADS_SQL = PARSED_CTE + "\nSELECT partition, \"offset\", " + ", ".join(f'"{f}"' for f in _STREAM_FIELDS) + " FROM parsed"

SENTINEL_NULLS_SQL = PARSED_CTE + """
SELECT partition, "offset",
  NULLIF(follower_count, 'User Info Error') AS follower_count,
  NULLIF(title, 'No Title Data Available') AS title,
  NULLIF(description, 'No description available Story format') AS description,
  NULLIF(image_src, 'Image src error.') AS image_src
FROM parsed"""

COMPAT_COUNTS_SQL = PARSED_CTE + f"""
SELECT partition, "offset", follower_count AS raw, {compat_count('follower_count')} AS count FROM parsed"""

EXACT_COUNTS_SQL = PARSED_CTE + f"""
SELECT partition, "offset", follower_count AS raw, {exact_count('follower_count')} AS count FROM parsed"""

STRIPPED_PATHS_SQL = PARSED_CTE + """
SELECT partition, "offset", replace(save_location, 'Local save in ', '') AS save_location FROM parsed"""

NARROWED_INTS_SQL = PARSED_CTE + """
SELECT partition, "offset", TRY_CAST("index" AS INTEGER) AS "index", TRY_CAST(downloaded AS INTEGER) AS downloaded
FROM parsed"""

EMPTY_AS_NULL_SQL = PARSED_CTE + "\nSELECT partition, \"offset\", " + ", ".join(
    f'"{f}"' if f in ("index", "downloaded") else f"NULLIF({f}, '') AS {f}" for f in _STREAM_FIELDS
) + " FROM parsed"

CONFORMED_SQL = PARSED_CTE + """
SELECT "index" AS ind, unique_id, title, description, follower_count, tag_list, is_image_or_video,
  image_src, downloaded, save_location, category
FROM parsed"""

CLEANED_SQL = CLEANED_CTE + f"\nSELECT {_SERVING} FROM cleaned"

CLEANED_EXACT_SQL = PARSED_CTE + "\nSELECT" + _EXACT_CLEAN + "\nFROM parsed"

FOLLOWER_READING_DIFF_SQL = PARSED_CTE + f"""
, readings AS (
  SELECT follower_count AS raw, COUNT(*) AS messages FROM parsed GROUP BY follower_count
)
SELECT raw, {compat_count('raw')} AS compat_count, {exact_count('raw')} AS exact_count, messages
FROM readings
WHERE {compat_count('raw')}::BIGINT IS DISTINCT FROM {exact_count('raw')}"""

FOLLOWER_COUNT_STATS_SQL = PARSED_CTE + f"""
, readings AS (
  SELECT {compat_count('follower_count')}::BIGINT AS c, {exact_count('follower_count')} AS e FROM parsed
)
SELECT 'compat' AS mode, COUNT(c) AS non_null, MAX(c) AS max_count, SUM(c)::BIGINT AS sum_count FROM readings
UNION ALL
SELECT 'exact', COUNT(e), MAX(e), SUM(e)::BIGINT FROM readings"""

CATEGORY_COUNTS_SQL = CLEANED_CTE + "\nSELECT category, COUNT(*) AS count FROM cleaned GROUP BY category"

MAX_FOLLOWERS_SQL = CLEANED_CTE + "\nSELECT MAX(follower_count) AS max_follower_count FROM cleaned"

CATEGORY_SUMMARY_SQL = CLEANED_CTE + """
SELECT category, COUNT(*) AS count, MAX(follower_count) AS max_follower_count FROM cleaned GROUP BY category"""

DISTINCT_POSTS_SQL = CLEANED_CTE + """
SELECT category, COUNT(*) AS rows, COUNT(DISTINCT unique_id) AS posts FROM cleaned GROUP BY category"""

CLEANED_NULL_COUNTS_SQL = CLEANED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, COUNT(*) AS rows FROM cleaned"
    for c in _SERVING.split(", ")
)

TAG_COUNTS_SQL = CLEANED_CTE + """
, tags AS (
  SELECT DISTINCT rowid_, trim(t.tag) AS tag
  FROM (SELECT row_number() OVER () AS rowid_, tag_list FROM cleaned WHERE tag_list IS NOT NULL) c,
       unnest(string_split(c.tag_list, ',')) AS t(tag)
)
SELECT tag, COUNT(*) AS rows FROM tags WHERE tag <> '' GROUP BY tag"""

DOWNLOAD_SHARE_SQL = CLEANED_CTE + """
SELECT category, COUNT(*) AS rows, COUNT(*) FILTER (WHERE downloaded = 1) AS downloaded_rows,
  (COUNT(*) FILTER (WHERE downloaded = 1))::DOUBLE / COUNT(*) AS share
FROM cleaned GROUP BY category"""

MALFORMED_BY_PARTITION_SQL = "WITH" + _PAYLOAD_CTE + """,
flags AS (
  SELECT partition, is_obj,
    CASE WHEN is_obj THEN (""" + " OR ".join(
    f"json_type(p, '$.{f}') IS NULL OR json_type(p, '$.{f}') = 'NULL'" for f in _RAW_FIELDS
) + """) ELSE false END AS incomplete
  FROM obj
)
SELECT partition, COUNT(*) AS messages, COUNT(*) FILTER (WHERE NOT is_obj) AS not_object,
  COUNT(*) FILTER (WHERE incomplete) AS incomplete
FROM flags GROUP BY partition"""

# --- order, state and progress ----------------------------------------------

EVENT_NUMBERS_SQL = """
SELECT partition, "offset", row_number() OVER (ORDER BY partition, "offset") - 1 AS n,
  'events/' || (row_number() OVER (ORDER BY partition, "offset") - 1) || '.json' AS archive_key
FROM topic_messages"""

LATE_MESSAGES_SQL = """
WITH seen AS (
  SELECT partition, "offset", "timestamp",
    MAX("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM topic_messages
)
SELECT partition, "offset", "timestamp", epoch_us(m) - epoch_us("timestamp") AS lateness_us
FROM seen WHERE "timestamp" < m"""

CONSUMER_LAG_SQL = """
WITH ends AS (SELECT partition, MAX("offset") + 1 AS end_offset FROM topic_messages GROUP BY partition),
done AS (SELECT partition, MAX(end_offset) AS c FROM offset_commits WHERE committed GROUP BY partition)
SELECT e.partition, e.end_offset, COALESCE(d.c, 0) AS committed_offset, e.end_offset - COALESCE(d.c, 0) AS lag
FROM ends e LEFT JOIN done d USING (partition)"""

IDENTICAL_PAYLOADS_SQL = """
WITH ranked AS (
  SELECT partition, "offset", "timestamp",
    COUNT(*) OVER (PARTITION BY value) AS copies,
    row_number() OVER (PARTITION BY value ORDER BY "timestamp", partition, "offset") AS r
  FROM topic_messages
)
SELECT partition, "offset", "timestamp", copies FROM ranked WHERE r = 1"""

LATEST_POST_STATE_SQL = CLEANED_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS r
  FROM cleaned WHERE unique_id IS NOT NULL
)
SELECT unique_id, ind, title, description, follower_count, tag_list, is_image_or_video, image_src,
  downloaded, save_location, category, "timestamp" AS last_timestamp
FROM ranked WHERE r = 1"""

UPSERTED_SERVING_SQL = CLEANED_CTE + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS r
  FROM cleaned WHERE unique_id IS NOT NULL
),
latest AS (SELECT {_SERVING} FROM ranked WHERE r = 1)
SELECT {_SERVING} FROM serving_posts s
WHERE s.unique_id IS NULL OR s.unique_id NOT IN (SELECT unique_id FROM latest)
UNION ALL
SELECT {_SERVING} FROM latest"""

RESUMED_LOAD_SQL = CLEANED_CTE + f"""
, done AS (SELECT partition, MAX(end_offset) AS c FROM offset_commits WHERE committed GROUP BY partition)
SELECT cleaned.partition, cleaned."offset", {', '.join('cleaned.' + c for c in _SERVING.split(', '))}
FROM cleaned LEFT JOIN done USING (partition)
WHERE cleaned."offset" >= COALESCE(done.c, 0)"""

HOURLY_CATEGORY_COUNTS_SQL = CLEANED_CTE + """
SELECT date_trunc('hour', "timestamp") AS hour_start, category, COUNT(*) AS count
FROM cleaned GROUP BY 1, 2"""

DISTINCT_PAYLOAD_LOAD_SQL = CLEANED_CTE + f"""
, firsts AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY partition, "offset") AS r FROM (
    SELECT cleaned.*, src.value FROM cleaned JOIN src USING (partition, "offset")
  )
)
SELECT {_SERVING} FROM firsts WHERE r = 1"""

UNREADABLE_PAYLOADS_SQL = "WITH" + _PAYLOAD_CTE + """
SELECT partition, "offset", p AS body FROM obj WHERE NOT is_obj"""

ARCHIVED_PAYLOADS_SQL = """
SELECT partition, "offset", TRY(decode(value)) AS body FROM topic_messages"""

# --- archive ----------------------------------------------------------------

_ARCHIVE_CTE = r"""WITH archive_obj AS (
  SELECT object_key, last_modified, body AS p,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM archive_objects
),
scanned AS (
  SELECT object_key, last_modified,
    """ + _fields("p", _RAW_FIELDS) + """
  FROM archive_obj
)"""

SCANNED_ARCHIVE_SQL = _ARCHIVE_CTE + "\nSELECT object_key, " + ", ".join(f'"{f}"' for f in _RAW_FIELDS) + " FROM scanned"

_ARCHIVE_CLEANED_CTE = _ARCHIVE_CTE + ",\narchive_cleaned AS (\n  SELECT object_key, last_modified," + _COMPAT_CLEAN + "\n  FROM scanned\n)"

REFRESHED_SERVING_SQL = _ARCHIVE_CLEANED_CTE + f"\nSELECT {_SERVING} FROM archive_cleaned"

INCREMENTAL_LOAD_SQL = _ARCHIVE_CLEANED_CTE + f"\nSELECT object_key, {_SERVING} FROM archive_cleaned"

ARCHIVE_GAPS_SQL = r"""
WITH n AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(object_key, '^events/([0-9]+)\.json$', 1) AS BIGINT) AS n
  FROM archive_objects WHERE regexp_full_match(object_key, 'events/[0-9]+\.json')
),
nxt AS (SELECT n, lead(n) OVER (ORDER BY n) AS following FROM n WHERE n IS NOT NULL)
SELECT n + 1 AS first_missing, following - 1 AS last_missing, following - n - 1 AS missing
FROM nxt WHERE following > n + 1"""

RECONCILED_COUNTS_SQL = (
    CLEANED_CTE.replace("WITH", "WITH", 1)
    + ",\n"
    + _ARCHIVE_CLEANED_CTE.replace("WITH ", "", 1)
    + """
, b AS (SELECT unique_id, COUNT(*) AS n FROM archive_cleaned WHERE unique_id IS NOT NULL GROUP BY unique_id),
s AS (SELECT unique_id, COUNT(*) AS n FROM cleaned WHERE unique_id IS NOT NULL GROUP BY unique_id)
SELECT COALESCE(b.unique_id, s.unique_id) AS unique_id, COALESCE(b.n, 0) AS batch_rows, COALESCE(s.n, 0) AS stream_rows
FROM b FULL OUTER JOIN s ON b.unique_id = s.unique_id
WHERE COALESCE(b.n, 0) <> COALESCE(s.n, 0)"""
)

REFRESH_DIFF_SQL = _ARCHIVE_CLEANED_CTE + f"""
, old_rows AS (SELECT {_SERVING}, COUNT(*) AS k FROM serving_posts WHERE unique_id IS NOT NULL GROUP BY ALL),
new_rows AS (SELECT {_SERVING}, COUNT(*) AS k FROM archive_cleaned WHERE unique_id IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT COALESCE(o.unique_id, n.unique_id) AS unique_id, COALESCE(o.k, 0) AS ok, COALESCE(n.k, 0) AS nk
  FROM old_rows o FULL OUTER JOIN new_rows n ON """ + " AND ".join(
    f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _SERVING.split(", ")
) + """
),
per AS (SELECT unique_id, SUM(ok) AS old_rows, SUM(nk) AS new_rows, MAX(CASE WHEN ok <> nk THEN 1 ELSE 0 END) AS d
        FROM pairs GROUP BY unique_id)
SELECT unique_id,
  CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' WHEN d = 1 THEN 'changed' ELSE 'same' END AS status,
  old_rows::BIGINT AS old_rows, new_rows::BIGINT AS new_rows
FROM per"""

# --- ingest -----------------------------------------------------------------

def _reason(field: str) -> str:
    kind = f"json_type(body, '$.{field}')"
    if field in ("index", "downloaded"):
        text = f"json_extract_string(body, '$.{field}')"
        ok = (
            f"(({kind} IN ('BIGINT', 'UBIGINT') OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+')))"
            f" AND TRY_CAST({text} AS BIGINT) IS NOT NULL)"
        )
    else:
        ok = f"({kind} = 'VARCHAR')"
    return (
        f"CASE WHEN {kind} IS NULL THEN 'missing:{field}' WHEN {kind} = 'NULL' THEN 'null:{field}' "
        f"WHEN NOT {ok} THEN 'type:{field}' END"
    )


def _outcomes(source: str, columns: str, prefix: str = "") -> str:
    """CTEs judging the ``body`` of each row of ``source``, the last one named ``{prefix}outcomes``."""
    return (
        f"""{prefix}req AS ({source}),
{prefix}obj AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM {prefix}req),
{prefix}outcomes AS (
  SELECT {columns}, body,
    CASE WHEN is_obj IS NOT TRUE THEN ['malformed'] ELSE list_filter(["""
        + ", ".join(_reason(f) for f in _RAW_FIELDS)
        + f"""], lambda x: x IS NOT NULL) END AS errors
  FROM {prefix}obj
)"""
    )


_OUTCOMES_CTE = "WITH " + _outcomes("SELECT DISTINCT request_id, received_at, body FROM ingest_requests", "request_id, received_at")

_ACCEPTED_VALUES = ", ".join(
    f"TRY_CAST(json_extract_string(body, '$.{f}') AS BIGINT) AS \"{f}\"" if f in ("index", "downloaded")
    else f"json_extract_string(body, '$.{f}') AS {f}"
    for f in _RAW_FIELDS
)

ACCEPTED_REQUESTS_SQL = _OUTCOMES_CTE + f"\nSELECT request_id, {_ACCEPTED_VALUES}\nFROM outcomes WHERE len(errors) = 0"

UNMATCHED_REQUESTS_SQL = _OUTCOMES_CTE + ", " + _outcomes(
    'SELECT request_id, partition, "offset", TRY(decode(value)) AS body FROM request_messages', 'request_id, partition, "offset"', "sent_"
) + f""",
wanted AS (SELECT request_id, {_ACCEPTED_VALUES} FROM outcomes WHERE len(errors) = 0),
sent AS (SELECT request_id, partition, "offset", {_ACCEPTED_VALUES} FROM sent_outcomes WHERE len(errors) = 0),
delivered AS (SELECT sent.request_id, sent.partition, sent."offset" FROM sent JOIN wanted USING (request_id, {", ".join(f'"{f}"' for f in _RAW_FIELDS)}))
SELECT 'request' AS side, request_id, NULL::INTEGER AS partition, NULL::BIGINT AS "offset"
FROM wanted WHERE request_id NOT IN (SELECT request_id FROM delivered)
UNION ALL
SELECT 'message', request_id, partition, "offset"
FROM request_messages m WHERE NOT EXISTS (FROM delivered d WHERE d.partition = m.partition AND d."offset" = m."offset")"""

REJECTED_REQUESTS_SQL = _OUTCOMES_CTE + "\nSELECT request_id, body, errors FROM outcomes WHERE len(errors) > 0"

REJECTION_REASON_COUNTS_SQL = _OUTCOMES_CTE + """
SELECT reason, COUNT(*) AS requests FROM (
  SELECT DISTINCT request_id, unnest(errors) AS reason FROM outcomes
) GROUP BY reason"""

HOURLY_INGEST_SQL = _OUTCOMES_CTE + """
SELECT date_trunc('hour', received_at) AS hour_start, COUNT(*) AS requests,
  COUNT(*) FILTER (WHERE len(errors) = 0) AS accepted, COUNT(*) FILTER (WHERE len(errors) > 0) AS rejected
FROM outcomes GROUP BY 1"""

REQUEST_OUTCOMES_SQL = _OUTCOMES_CTE + """
SELECT request_id, len(errors) = 0 AS accepted, errors FROM outcomes"""

CLEANED_REQUESTS_SQL = (
    _OUTCOMES_CTE
    + ",\naccepted AS (\n  SELECT request_id, "
    + ", ".join(
        f"TRY_CAST(json_extract_string(body, '$.{f}') AS BIGINT) AS \"{f}\"" if f in ("index", "downloaded")
        else f"json_extract_string(body, '$.{f}') AS {f}"
        for f in _RAW_FIELDS
    )
    + "\n  FROM outcomes WHERE len(errors) = 0\n)\nSELECT request_id,"
    + _COMPAT_CLEAN
    + "\nFROM accepted"
)

# --- reach and versions -------------------------------------------------------

REACH_BANDS_SQL = CLEANED_CTE + """
SELECT category,
  CASE WHEN follower_count IS NULL THEN 'no count' WHEN follower_count >= 1000000 THEN '1M and more'
       WHEN follower_count >= 1000 THEN '1k to under 1M' ELSE 'under 1k' END AS band,
  COUNT(*) AS rows
FROM cleaned GROUP BY 1, 2"""

POST_VERSIONS_SQL = CLEANED_CTE + """
, versions AS (
  SELECT unique_id, COUNT(*) AS versions FROM (
    SELECT DISTINCT unique_id, ind, title, description, follower_count, tag_list, is_image_or_video,
      image_src, downloaded, save_location, category
    FROM cleaned WHERE unique_id IS NOT NULL
  ) GROUP BY unique_id
)
SELECT c.unique_id, COUNT(*) AS messages, ANY_VALUE(v.versions) AS versions,
  MIN(c."timestamp") AS first_seen, MAX(c."timestamp") AS last_seen
FROM cleaned c JOIN versions v USING (unique_id)
GROUP BY c.unique_id"""

LATE_SHARE_BY_HOUR_SQL = """
WITH seen AS (
  SELECT partition, "offset", "timestamp",
    MAX("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM topic_messages
)
SELECT partition, date_trunc('hour', "timestamp") AS hour_start, COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE "timestamp" < m) AS late,
  MAX(CASE WHEN "timestamp" < m THEN epoch_us(m) - epoch_us("timestamp") END) AS max_lateness_us,
  (COUNT(*) FILTER (WHERE "timestamp" < m))::DOUBLE / COUNT(*) AS late_share
FROM seen GROUP BY 1, 2"""

# --- changes over time --------------------------------------------------------

_VALUES = ", ".join(c for c in _SERVING.split(", ") if c != "unique_id")
_MESSAGE_ORDER = 'PARTITION BY unique_id ORDER BY "timestamp", partition, "offset"'

POST_HISTORY_SQL = CLEANED_CTE + f"""
, marked AS (
  SELECT *, row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER ({_MESSAGE_ORDER}) OR row_number() OVER ({_MESSAGE_ORDER}) = 1 AS starts
  FROM cleaned WHERE unique_id IS NOT NULL
),
numbered AS (SELECT *, SUM(starts::INTEGER) OVER ({_MESSAGE_ORDER} ROWS UNBOUNDED PRECEDING)::BIGINT AS version FROM marked),
sizes AS (SELECT unique_id, version, COUNT(*) AS messages FROM numbered GROUP BY ALL)
SELECT unique_id, version, "timestamp" AS valid_from,
  lead("timestamp") OVER (PARTITION BY unique_id ORDER BY version) AS valid_to, messages, {_VALUES}
FROM numbered JOIN sizes USING (unique_id, version) WHERE starts"""

DAILY_TOP_TAGS_SQL = CLEANED_CTE + """
, used AS (
  SELECT "timestamp"::DATE AS day, trim(t.tag) AS tag, COUNT(DISTINCT unique_id) AS posts
  FROM cleaned, unnest(string_split(tag_list, ',')) AS t(tag)
  WHERE trim(t.tag) <> '' AND unique_id IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag)::INTEGER AS rank FROM used)
SELECT r.day, r.rank, r.tag, r.posts, COALESCE(b.posts, 0) AS previous_posts
FROM ranked r LEFT JOIN used b ON b.tag = r.tag AND b.day = r.day - 1 WHERE r.rank <= 10"""

REPLAYED_MESSAGES_SQL = CLEANED_CTE + f"""
, starts AS (SELECT partition, MIN("offset") AS start FROM topic_messages WHERE "timestamp" >= '2026-03-20 00:00:00+00' GROUP BY partition)
SELECT partition, "offset", {_SERVING} FROM cleaned JOIN starts USING (partition) WHERE "offset" >= start"""

MERGED_CATEGORY_SUMMARY_SQL = CLEANED_CTE + ",\n" + _ARCHIVE_CLEANED_CTE.replace("WITH ", "", 1) + """
, both_sides AS (
  SELECT category, follower_count, 1 AS b, 0 AS s FROM archive_cleaned WHERE last_modified < '2026-03-30 13:09:00+00'
  UNION ALL SELECT category, follower_count, 0, 1 FROM cleaned WHERE "timestamp" >= '2026-03-30 13:09:00+00'
)
SELECT category, SUM(b)::BIGINT AS batch_count, SUM(s)::BIGINT AS stream_count, COUNT(*) AS count,
  MAX(follower_count) AS max_follower_count
FROM both_sides GROUP BY category"""

# --- watching the stream ------------------------------------------------------

DELIVERIES_SQL = _OUTCOMES_CTE + ", " + _outcomes('SELECT request_id, "timestamp", TRY(decode(value)) AS body FROM request_messages', 'request_id, "timestamp"', "sent_") + f""",
wanted AS (SELECT request_id, received_at, {_ACCEPTED_VALUES} FROM outcomes WHERE len(errors) = 0),
sent AS (SELECT request_id, "timestamp", {_ACCEPTED_VALUES} FROM sent_outcomes WHERE len(errors) = 0),
delivered AS (
  SELECT request_id, MIN("timestamp") AS delivered_at
  FROM sent JOIN wanted USING (request_id, {", ".join(f'"{f}"' for f in _RAW_FIELDS)})
  WHERE "timestamp" BETWEEN received_at AND received_at + INTERVAL 30 SECONDS GROUP BY request_id
),
latest AS (SELECT MAX(t) AS latest FROM (SELECT received_at AS t FROM ingest_requests UNION ALL SELECT "timestamp" FROM request_messages))
SELECT request_id, received_at, CASE WHEN delivered_at IS NULL THEN 'lost' ELSE 'delivered' END AS status, delivered_at,
  epoch_us(delivered_at) - epoch_us(received_at) AS delay_us
FROM wanted LEFT JOIN delivered USING (request_id), latest
WHERE delivered_at IS NOT NULL OR received_at + INTERVAL 30 SECONDS < latest"""

RESEND_BURSTS_SQL = CLEANED_CTE + """
, marked AS (
  SELECT unique_id, "timestamp",
    COALESCE("timestamp" > lag("timestamp") OVER (PARTITION BY unique_id ORDER BY "timestamp") + INTERVAL 1 HOUR, true)::INTEGER AS starts
  FROM cleaned WHERE unique_id IS NOT NULL
),
numbered AS (SELECT *, SUM(starts) OVER (PARTITION BY unique_id ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT unique_id, MIN("timestamp") AS first_sent, MAX("timestamp") AS last_sent, COUNT(*) AS messages,
  MAX("timestamp") + INTERVAL 1 HOUR < (SELECT MAX("timestamp") FROM topic_messages) AS ended
FROM numbered GROUP BY unique_id, burst HAVING COUNT(*) > 1"""

COMPLETE_HOURS_SQL = CLEANED_CTE + """
, seen AS (
  SELECT *, date_trunc('hour', "timestamp") AS hour_start,
    MAX("timestamp") OVER (PARTITION BY partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM cleaned
),
slowest AS (SELECT MIN(latest) AS latest FROM (SELECT MAX("timestamp") AS latest FROM topic_messages GROUP BY partition))
SELECT hour_start, category, COUNT(*) AS count, MAX(follower_count) AS max_follower_count
FROM seen, slowest
WHERE latest >= hour_start + INTERVAL 25 HOURS AND (clock IS NULL OR clock < hour_start + INTERVAL 25 HOURS)
GROUP BY hour_start, category"""

# --- requests against the topic -------------------------------------------------

_DIFFERENCES = ", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM c.{c} THEN '{c}' END" for c in _VALUES.split(", "))

REQUEST_CHANGES_SQL = CLEANED_CTE + ",\n" + _outcomes(
    "SELECT DISTINCT request_id, received_at, body FROM ingest_requests", "request_id, received_at", "asked_"
) + f""",
accepted AS (SELECT request_id, received_at, {_ACCEPTED_VALUES} FROM asked_outcomes WHERE len(errors) = 0),
requests AS (SELECT request_id, received_at, {_COMPAT_CLEAN} FROM accepted)
SELECT r.request_id, r.unique_id, r.received_at, c."timestamp" AS current_from,
  CASE WHEN c.unique_id IS NOT NULL THEN list_filter([{_DIFFERENCES}], lambda x: x IS NOT NULL) END AS changed
FROM requests r LEFT JOIN cleaned c ON c.unique_id = r.unique_id AND c."timestamp" <= r.received_at
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY c."timestamp" DESC NULLS LAST, c.partition DESC, c."offset" DESC) = 1"""

# --- reach ----------------------------------------------------------------------

CATEGORY_TOTALS_SQL = CLEANED_CTE + """
, dated AS (SELECT "timestamp"::DATE AS day, category, is_image_or_video AS media, follower_count FROM cleaned)
SELECT COALESCE(NULLIF(concat_ws(',', CASE WHEN GROUPING(day) = 0 THEN 'day' END, CASE WHEN GROUPING(category) = 0 THEN 'category' END,
    CASE WHEN GROUPING(media) = 0 THEN 'media' END), ''), 'total') AS level,
  day, category, media, COUNT(*) AS rows, MAX(follower_count) AS max_follower_count
FROM dated GROUP BY CUBE (day, category, media)"""

# Exact numbers of distinct posts, which the estimates come near.
WEEKLY_REACH_SQL = CLEANED_CTE + """
, dated AS (SELECT "timestamp"::DATE AS day, category, unique_id FROM cleaned),
days AS (SELECT unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
SELECT days.day, category, COUNT(*) AS rows, COUNT(DISTINCT unique_id) AS posts
FROM days JOIN dated ON dated.day BETWEEN days.day - 6 AND days.day GROUP BY ALL"""

ERASED_ARCHIVE_SQL = """
SELECT object_key, last_modified, body FROM archive_objects
WHERE NOT COALESCE(contains(body, '7d1e0c52-8a4b-4f3e-9c61-2b5f8e0a9d47'), false)"""
