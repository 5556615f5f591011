"""Subqueries and expressions that the DuckDB statements of the jobs' results have in common.

The statements read the crawl folder's tables as views of the same names. They are written for
plainness, not speed, and share no code with the jobs, so that they check them independently.
"""

PAYLOAD_COLUMNS = {
    "channel_overview": "channel_id, channel_name, description, published_at, country, view_count,"
    " subscriber_count, video_count, playlist_id",
    "all_videos": "video_id, video_published_at, video_title, video_description, playlist_id",
    "video_details": "video_id, published_at, video_title, video_description, category_id,"
    " video_duration, video_view_count, video_like_count, video_comment_count",
    "playlist": "playlist_id, published_at, channel_id, playlist_title",
    "video_playlists": "video_id, video_published_at, video_title, video_description, playlist_id",
    "video_comments": "comment_id, channel_id, video_id, comment_text_display, comment_author,"
    " comment_author_url, comment_author_channel_id, comment_like_count, comment_published_at,"
    " comment_updated_at, comment_reply_count",
    "video_replies": "reply_comment_id, comment_id_parrent, reply_text_display, reply_author,"
    " reply_author_url, reply_channel_id, reply_like_count, reply_published_at, reply_updated_at",
}
NEWEST_FIRST = "export_date DESC, arrival_no DESC"
EXPORT_DAY = "strptime(export_date, '%Y%m%d')::DATE"


def union_all(statements) -> str:
    """The rows of all statements."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def first_row_per_key(rows: str, key: str, order: str = NEWEST_FIRST) -> str:
    """Each key's first row in an order."""
    return f"(FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def counter(text: str) -> str:
    """Plain digits as an integer."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN {text}::BIGINT END"
    )


def utc_time(text: str) -> str:
    """Time text as a timestamp in UTC."""
    return f"try_strptime({text}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ'])"


def to_utc(instant: str) -> str:
    """An instant as a timestamp in UTC, whatever the connection's time zone."""
    return f"make_timestamp(epoch_us({instant}))"


def mark(name: str, default: str = "TIMESTAMP '2000-01-01'") -> str:
    """A stored mark, or a default."""
    stored = f"SELECT {to_utc('last_updated')} FROM load_checkpoints WHERE table_name = '{name}'"
    return f"coalesce(({stored}), {default})"


def is_new_edit(text: str, name: str) -> str:
    """Whether an edit time is readable and after a row mark."""
    return f"coalesce({utc_time(text)} > {mark(name, "TIMESTAMP '-infinity'")}, false)"


def with_batch_flag(table: str) -> str:
    """A lake table with `in_batch` for the rows that landed after its mark."""
    return f"(SELECT *, {to_utc('landed_at')} > {mark(table)} AS in_batch FROM {table})"


def staged_columns(table: str) -> str:
    """The select list of a staging table."""
    names = [*PAYLOAD_COLUMNS[table].split(", "), "export_date"]
    text = ", ".join(f"{name}::VARCHAR AS {name}" for name in names)
    joined = " || ".join(f"coalesce({name}::VARCHAR, 'None')" for name in names)
    return f"{text}, sha256({joined}) AS row_hash"


def gain(last: str, first: str) -> str:
    """A difference of totals, of which one may be missing."""
    difference = f"coalesce({last}, 0) - coalesce({first}, 0)"
    return f"CASE WHEN coalesce({last}, {first}) IS NOT NULL THEN ({difference})::BIGINT END"


DURATION_GROUP = """
CASE WHEN coalesce(video_duration, 0) <= 300 THEN '1. <=5m'
     WHEN video_duration <= 900 THEN '2. 5m-15m'
     WHEN video_duration <= 1800 THEN '3. 15m-30m'
     WHEN video_duration <= 3600 THEN '4. 30m- 60m'
     ELSE '5. >60m' END"""

CHANNEL_FACTS = f"""(
SELECT * REPLACE ({counter("view_count")} AS view_count,
                  {counter("subscriber_count")} AS subscriber_count,
                  {counter("video_count")} AS video_count),
       {EXPORT_DAY} AS d_date
FROM {first_row_per_key("channel_overview", "channel_id, export_date")})"""

VIDEO_FACTS = f"""(
SELECT * REPLACE ({counter("video_view_count")} AS video_view_count,
                  {counter("video_like_count")} AS video_like_count,
                  {counter("video_comment_count")} AS video_comment_count),
       {EXPORT_DAY} AS d_date
FROM {first_row_per_key("video_details", "video_id, export_date")})"""

LATEST_CHANNEL_FACTS = first_row_per_key(CHANNEL_FACTS, "channel_id")
LATEST_VIDEO_FACTS = first_row_per_key(VIDEO_FACTS, "video_id")
LATEST_UPLOADS = first_row_per_key("all_videos WHERE video_id IS NOT NULL", "video_id")
LATEST_PLAYLIST_ENTRIES = first_row_per_key(
    "video_playlists WHERE video_id IS NOT NULL", "video_id"
)
COMMENTS = first_row_per_key(
    "video_comments", "comment_id", "comment_updated_at DESC, arrival_no DESC"
)
REPLIES = first_row_per_key(
    "video_replies", "reply_comment_id", "reply_updated_at DESC, arrival_no DESC"
)

DATES = f"""(
SELECT d_date, ceil(day(d_date) / 7)::INT AS week, month(d_date)::INT AS month,
       year(d_date)::INT AS year
FROM (SELECT DISTINCT {EXPORT_DAY} AS d_date FROM channel_overview))"""

UPLOADS = f"""(
SELECT v.video_id, {utc_time("v.video_published_at")}::DATE AS video_published_at, v.video_title,
       v.video_description, coalesce(e.playlist_id, v.playlist_id) AS playlist_id,
       if(p.playlist_id IS NULL, 'Other', p.playlist_title) AS playlist_title
FROM {LATEST_UPLOADS} v
LEFT JOIN {LATEST_PLAYLIST_ENTRIES} e ON e.video_id = v.video_id
LEFT JOIN {first_row_per_key("playlist", "playlist_id")} p
       ON p.playlist_id = coalesce(e.playlist_id, v.playlist_id))"""

PAGES = f"""(
SELECT *, strftime({to_utc("fetched_at")}, '%Y%m%d') AS export_date,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[ \\t\\r\\n]*') THEN 'empty'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(doc, '$.error') <> 'NULL' THEN 'api_error'
            WHEN json_type(doc, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM api_pages))"""

ITEMS = f"""(
SELECT page_id, endpoint, request_key, export_date, unnest(items) AS item,
       unnest(range(len(items)))::INT AS item_no
FROM (SELECT *, json_extract(doc, '$.items[*]') AS items FROM {PAGES} WHERE reason IS NULL))"""

_PLAYLIST_ENTRIES = f"""
SELECT page_id, item_no,
       item ->> '$.contentDetails.videoId' AS video_id,
       coalesce(item ->> '$.contentDetails.videoPublishedAt', 'N/A') AS video_published_at,
       item ->> '$.snippet.title' AS video_title,
       item ->> '$.snippet.description' AS video_description,
       item ->> '$.snippet.playlistId' AS playlist_id,
       export_date
FROM {ITEMS}"""

# Each table's rows in the good pages.
CRAWLED_ROWS = {
    "channel_overview": f"""(
SELECT page_id, item_no,
       item ->> '$.id' AS channel_id,
       item ->> '$.snippet.title' AS channel_name,
       item ->> '$.snippet.description' AS description,
       item ->> '$.snippet.publishedAt' AS published_at,
       item ->> '$.snippet.country' AS country,
       item ->> '$.statistics.viewCount' AS view_count,
       item ->> '$.statistics.subscriberCount' AS subscriber_count,
       item ->> '$.statistics.videoCount' AS video_count,
       item ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist_id,
       export_date
FROM {ITEMS} WHERE endpoint = 'channels')""",
    "all_videos": f"({_PLAYLIST_ENTRIES} WHERE endpoint = 'uploads')",
    "video_playlists": f"({_PLAYLIST_ENTRIES} WHERE endpoint = 'playlist_items')",
    "video_details": f"""(
SELECT page_id, item_no,
       item ->> '$.id' AS video_id,
       item ->> '$.snippet.publishedAt' AS published_at,
       item ->> '$.snippet.title' AS video_title,
       item ->> '$.snippet.description' AS video_description,
       item ->> '$.snippet.categoryId' AS category_id,
       CASE WHEN iso SIMILAR TO 'P(\\d+W)?(\\d+D)?(T(\\d+H)?(\\d+M)?(\\d+(\\.\\d+)?S)?)?'
                 AND iso[-1] NOT IN ('P', 'T')
            THEN ('0' || regexp_extract(iso, '(\\d+)W', 1))::BIGINT * 604800
               + ('0' || regexp_extract(iso, '(\\d+)D', 1))::BIGINT * 86400
               + ('0' || regexp_extract(iso, '(\\d+)H', 1))::BIGINT * 3600
               + ('0' || regexp_extract(iso, '(\\d+)M', 1))::BIGINT * 60
               + ('0' || regexp_extract(iso, '(\\d+)(\\.\\d+)?S', 1))::BIGINT END AS video_duration,
       item ->> '$.statistics.viewCount' AS video_view_count,
       item ->> '$.statistics.likeCount' AS video_like_count,
       item ->> '$.statistics.commentCount' AS video_comment_count,
       export_date
FROM (SELECT *, item ->> '$.contentDetails.duration' AS iso FROM {ITEMS})
WHERE endpoint = 'videos')""",
    "playlist": f"""(
SELECT page_id, item_no,
       item ->> '$.id' AS playlist_id,
       item ->> '$.snippet.publishedAt' AS published_at,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.title' AS playlist_title,
       export_date
FROM {ITEMS} WHERE endpoint = 'playlists')""",
    "video_comments": f"""(
SELECT page_id, item_no,
       item ->> '$.id' AS comment_id,
       item ->> '$.snippet.channelId' AS channel_id,
       item ->> '$.snippet.videoId' AS video_id,
       post ->> '$.textDisplay' AS comment_text_display,
       post ->> '$.authorDisplayName' AS comment_author,
       post ->> '$.authorChannelUrl' AS comment_author_url,
       post ->> '$.authorChannelId.value' AS comment_author_channel_id,
       (post ->> '$.likeCount')::BIGINT AS comment_like_count,
       post ->> '$.publishedAt' AS comment_published_at,
       post ->> '$.updatedAt' AS comment_updated_at,
       (item ->> '$.snippet.totalReplyCount')::BIGINT AS comment_reply_count,
       export_date
FROM (SELECT *, json_extract(item, '$.snippet.topLevelComment.snippet') AS post FROM {ITEMS})
WHERE endpoint = 'comment_threads')""",
    "video_replies": f"""(
SELECT page_id, item_no, reply_no,
       reply ->> '$.id' AS reply_comment_id,
       reply ->> '$.snippet.parentId' AS comment_id_parrent,
       reply ->> '$.snippet.textDisplay' AS reply_text_display,
       reply ->> '$.snippet.authorDisplayName' AS reply_author,
       reply ->> '$.snippet.authorChannelUrl' AS reply_author_url,
       reply ->> '$.snippet.authorChannelId.value' AS reply_channel_id,
       (reply ->> '$.snippet.likeCount')::BIGINT AS reply_like_count,
       reply ->> '$.snippet.publishedAt' AS reply_published_at,
       reply ->> '$.snippet.updatedAt' AS reply_updated_at,
       export_date
FROM (SELECT *, unnest(replies) AS reply, unnest(range(len(replies)))::INT AS reply_no
      FROM (SELECT *, json_extract(item, '$.replies.comments[*]') AS replies FROM {ITEMS}))
WHERE endpoint = 'comment_threads')""",
}
