"""Generate a small crawl folder covering the data quality issues the inputs can have.

All data, including the comments and malformed responses, is synthetic.
Values are sampled from small pools to produce duplicate keys, conflicting rows and orphan records.
"""

import json
import random
from datetime import timedelta

from tests.support import page, parse_utc, write_crawl
from viewledger.entities import ENTITIES, VIDEO_REPLIES, FieldType
from viewledger.sources.legacy_lake import LOG_ROW_COLUMNS

_DAYS = [
    "20241223",
    "20241224",
    "20241229",
    "20241230",
    "20241231",
    "20250102",
    "20250105",
]
_WATERMARK = parse_utc("2024-12-30T23:59:59")

_CHANNELS = ["ch", "CH", "cħ", "c4", "c5", "c6", "c7"]
_VIDEOS = [f"v{n}" for n in range(14)] + ["V1", "v😀", "v￠"]
_PLAYLISTS = [f"p{n}" for n in range(8)] + ["P1"]
_COMMENTS = [f"m{n}" for n in range(60)]
_TEXTS = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    "",
    "Other",
    "None",
    "N/A",
    "NA",
    "é",
    "é",
    "x\ny",
    None,
]
_BAD_COUNTERS = [
    "",
    "N/A",
    "1,204",
    "1.2K",
    "-5",
    "+5",
    " 7",
    "7\n",
    "٣",
    "1" * 19,
    None,
]
_EDIT_TIMESTAMPS = [
    "2019-12-31T23:59:59Z",
    "2024-12-29T23:00:00Z",
    "2024-12-30T00:00:00Z",
    "2024-12-30T23:59:59Z",
    "2024-12-31T00:00:00Z",
    "2024-12-31T00:59:59Z",
    "2025-01-05T01:30:00Z",
]
_UNPARSEABLE_VALUES = [None, "", "N/A"]
_DURATIONS = [
    "PT5M",
    "PT5M1S",
    "P1W2DT3H",
    "PT1.9S",
    "P0D",
    "P1M",
    "PT",
    "P1DT",
    "pt5m",
    "",
    None,
]
_FAILED_BODIES = [
    None,
    " \t\r\n",
    "<html>502</html>",
    '{"items": [{"id": "cut"}',
    '{"items": []} trailing',
    '[{"items": []}]',
    '{"items": {"id": "not a list"}}',
    '{"items": null}',
    '{"error": {"code": 403, "errors": [{"reason": "first"}, {"reason": "second"}]}}',
    '{"error": {}, "items": [{"id": "refused"}]}',
]


def _candidate_values(name):
    if name == "reply_comment_id":
        return [f"r{n}" for n in range(70)]
    if name in ("comment_id", "comment_id_parrent"):
        return _COMMENTS
    if name in ("comment_author_channel_id", "reply_channel_id"):
        return [*_CHANNELS, "fan", "", None]
    if name.endswith("updated_at"):
        return _EDIT_TIMESTAMPS
    if name.endswith("published_at"):
        return _EDIT_TIMESTAMPS + (
            ["N/A"] if name == "video_published_at" else _UNPARSEABLE_VALUES
        )
    if name == "video_duration":
        return [None, 0, 300, 301, 900, 1800, 3600, 3601]
    if name in ("comment_like_count", "comment_reply_count", "reply_like_count"):
        return [None, 0, 1, 2, 2**33]
    if name.endswith("_count"):
        return [str(7**n) for n in range(14)] * 2 + ["0", "007", *_BAD_COUNTERS]
    ids = {"channel_id": _CHANNELS, "video_id": _VIDEOS, "playlist_id": _PLAYLISTS}
    return ids.get(name, _TEXTS)


def _random_lake_rows(rng, entity):
    # Each table omits some days and IDs that appear in the other tables.
    days = rng.sample(_DAYS, len(_DAYS) - 1)
    pools = {name: _candidate_values(name) for name in entity.payload}
    pools[entity.id] = rng.sample(pools[entity.id], len(pools[entity.id]) - 2)
    if "video_published_at" in pools:
        pools[entity.id].append(None)
    rows = []
    for arrival_no in rng.sample(
        range(10**6), 40 if entity.id == "channel_id" else 120
    ):
        day = rng.choice(days)
        delay = timedelta(seconds=rng.choice([3600, 3600, 86_399, 86_400, 400_000]))
        row = {name: rng.choice(pool) for name, pool in pools.items()}
        row |= {
            "arrival_no": arrival_no,
            "export_date": day,
            "landed_at": parse_utc(day) + delay,
        }
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_item(rng, entity):
    item = {"unknown": [{"field": 1}]}
    for field in entity.fields:
        pool = (
            _DURATIONS
            if field.kind is FieldType.DURATION
            else _candidate_values(field.name)
        )
        if field.name == entity.updated_at:
            pool = pool + _UNPARSEABLE_VALUES
        if rng.random() < 0.9:
            *parents, leaf = field.path.split(".")
            node = item
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = rng.choice(pool)
    if entity.id == "comment_id" and rng.random() < 0.6:
        item["replies"] = {
            "comments": [
                _random_item(rng, VIDEO_REPLIES) for _ in range(rng.randrange(4))
            ]
        }
    return item


def _random_pages(rng):
    tokens = [None, None, "t1", "t2", "t3", "t4", "T4", ""]
    page_ids = iter(rng.sample(range(10**6), 200))
    pages = []
    for entity in (entity for entity in ENTITIES if not entity.nested_in):
        valid_bodies = [
            json.dumps(
                {
                    "items": [
                        _random_item(rng, entity) for _ in range(rng.randrange(6))
                    ],
                    "nextPageToken": rng.choice(tokens),
                    "error": None,
                },
                indent=rng.choice([None, 1]),
                ensure_ascii=rng.random() < 0.5,
            )
            for _ in range(14)
        ]
        for body in valid_bodies + _FAILED_BODIES:
            fetched_at = rng.choice(["2025-01-06T00:00:00", "2025-01-07T23:59:59"])
            request = {
                "request_key": rng.choice("ab"),
                "page_token": rng.choice(tokens),
            }
            row = page(next(page_ids), entity.endpoint, body, fetched_at, **request)
            pages += [row] * rng.choice([1, 1, 2])
    return pages


def _random_listing(rng, tables=("playlist", "all_videos", "video_playlists")):
    key_templates = [
        "{0}/year=2024/month=12/{0}{1}.parquet",
        "{0}/year=2024/month=12/day=01/{0}9{1}.parquet",
        "{0}/year=2024/month=12/{0}{1}.parquet.tmp",
        "{0}/year=2024/month=12/{0}{1}.PARQUET",
        "{0}/year=2024/month=12/{0}{1} (1).parquet",
        "{0}_old/year=2024/month=12/{0}{1}.parquet",
        "{0}/{0}{1}.parquet",
        "{0}{1}.parquet",
    ]
    return [
        {
            "bucket_name": bucket,
            "file_key": template.format(table, day),
            "last_modified": _WATERMARK
            + timedelta(seconds=rng.choice([-500_000, 0, 1])),
            "size_bytes": rng.choice([0, 1, 2**40]),
        }
        for bucket in ("b", "B")
        for table in tables
        for day in [*_DAYS, "20240230"]
        for template in rng.sample(key_templates, 3)
    ]


def _writes(rng):
    write_numbers = iter(rng.sample(range(10**6), 1000))
    writes = []
    for entity, column in LOG_ROW_COLUMNS.items():
        # Combine two listings of the same object store so that some objects are written twice.
        for write in _random_listing(rng, [entity.name]) + _random_listing(
            rng, [entity.name]
        ):
            rows = [
                {
                    name: rng.choice([*_candidate_values(name), None])
                    for name in entity.payload
                }
                for _ in range(rng.randrange(6))
            ]
            content = rng.choice([rows, rows, rows, None])
            writes.append(write | {"write_no": next(write_numbers), column: content})
    return writes


def write_edge_case_crawl(folder, seed=0):
    """Write the edge-case crawl folder and return its path."""
    rng = random.Random(seed)
    watermarked_tables = [
        entity.name for entity in ENTITIES if "playlist" not in entity.name
    ]
    watermarks = dict.fromkeys(
        [*watermarked_tables, "video_comments_rows", "retired"], _WATERMARK
    ) | {"playlist": None}
    return write_crawl(
        folder,
        api_pages=_random_pages(rng),
        lake_files=_random_listing(rng),
        load_checkpoints=[
            {"table_name": name, "last_updated": ts} for name, ts in watermarks.items()
        ],
        **{entity.name: _random_lake_rows(rng, entity) for entity in ENTITIES},
        lake_objects=_writes(rng),
    )
