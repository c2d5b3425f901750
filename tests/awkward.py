"""Random edge-case tables, constrained only by their keys.

The data includes tied ranks, duplicate videos with conflicting values in every column, searches
that differ only in case, and strings that stress CSV and JSON handling. All of it, including the
corrupt lines, is synthetic.
"""

import json
from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests.rows import NOON, make_csv_body, day

SEARCHES = [
    {"search_query": query, "region_code": region}
    for query, region in [
        ("cats 2/3", "RU"),
        ("cats 2/3", "NA"),
        ("cats 2/3", "US"),
        ("Cats 2/3", "RU"),
        ('кот, "4k" a=b 5%', "RU"),
        ("?!", "US"),
    ]
]
TEXTS = [
    None,
    "",
    "NA",
    "null",
    " padded\t",
    "Cats, CATS and 2 or 3",
    'say "кот" #Tag#tag_2 #',
    '"',
    '""x',
    "two\nlines #кот",
    "crlf\r\ninside 4K",
    "lone\rreturn",
    "slash\\",
    '\\"',
    "#first",
    "ミゾ 🎈 &amp; cats",
    "～",
]
VIDEOS = ["", "V1", *(f"v{n}" for n in range(14))]
CHANNELS = ["", "C1", *(f"c{n}" for n in range(5))]
RANKS = [1, 1, 2, 3, 4, 10, 11, 50, 51, 99, 100, 101, 102, 640]
GOOD_COUNTERS = [None, "0", "7", "007", "12.0", "2147483647"]
BAD_COUNTERS = [
    "",
    "n/a",
    "-1",
    "+1",
    " 1",
    "1\n",
    "1.00",
    "1e3",
    "٣",
    "2147483648",
    "9" * 19,
]
GOOD_TIMES = [
    None,
    "2023-05-01T22:30:00Z",
    "2024-03-10T02:30:00Z",
    "2024-02-29T23:59:59Z",
]
BAD_TIMES = [
    "",
    "2023-02-30T10:00:00Z",
    "2023-05-01 10:00:00",
    "2023-05-01T25:00:00Z",
    "soon",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.calls = count(1)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def counter(self) -> str | None:
        return self.pick(BAD_COUNTERS if self.chance(0.02) else GOOD_COUNTERS)

    def time(self) -> str | None:
        return self.pick(BAD_TIMES if self.chance(0.02) else GOOD_TIMES)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [row for row in rows if self.chance(0.15)]
        self.random.shuffle(rows)
        return rows

    def snapshots(self, days: range) -> list[dict]:
        return [
            {**s, "date_extract": day(n)}
            for s in SEARCHES
            for n in days
            if self.chance(0.8)
        ]

    def fact(self, snapshot: dict, rank: int, channels: list[str]) -> dict:
        publish_times = [
            None,
            NOON,
            datetime(2024, 3, 10, 2, 30),
            datetime(2020, 1, 5, 23, 59),
        ]
        return {
            **snapshot,
            "rank": rank,
            "video_id": self.pick(
                VIDEOS if snapshot["search_query"] != "?!" else ["x", "y", "v1"]
            ),
            "title": self.pick(TEXTS),
            "description": self.pick(TEXTS),
            "view_count": self.pick([None, 0, 5, 5, 900, 3_000_000_000]),
            "like_count": self.pick([None, 0, 3, 2**31 - 1]),
            "comment_count": self.pick([None, None, 4]),
            "time_published": self.pick(publish_times),
            "channel_id": self.pick(channels),
            "channel_title": self.pick(TEXTS),
        }

    def hits(self, snapshot: dict) -> list[dict]:
        return [
            {
                **snapshot,
                "hit_seq": seq,
                "video_id": self.pick([None, *VIDEOS[:8]]),
                "title": self.pick(TEXTS),
                "description": self.pick(TEXTS),
                "view_count": self.counter(),
                "like_count": self.counter(),
                "comment_count": self.counter(),
                "time_published": self.time(),
                "channel_id": self.pick([None, "new", "newer", *CHANNELS]),
                "channel_title": self.pick(TEXTS[:5]),
                "landed_at": NOON,
            }
            for seq in sorted(self.random.sample(range(40), self.pick([1, 3, 12])))
        ]

    def call(self, response: dict) -> dict:
        minutes = self.pick([0, 0, 1, 59, 60, 61, 150])
        return {
            "fetch_seq": next(self.calls) * 7919 % 100_003,
            "fetched_at": datetime(2024, 3, 10, 1, 30) + timedelta(minutes=minutes),
            "response": None if self.chance(0.15) else response,
        }

    def items(self, make_item, sizes: list[int]) -> list | None:
        if self.chance(0.1):
            return None
        return [
            None if self.chance(0.05) else make_item() for _ in range(self.pick(sizes))
        ]

    def result(self) -> dict:
        snippet = {
            "title": self.pick(TEXTS),
            "publishedAt": self.time(),
            "channelId": self.pick([None, "new", *CHANNELS]),
            "channelTitle": self.pick(TEXTS),
        }
        return {"id": {"videoId": self.pick([None, *VIDEOS])}, "snippet": snippet}

    def detail(self) -> dict:
        counters = {
            name: self.counter() for name in ("viewCount", "likeCount", "commentCount")
        }
        return {"snippet": {"description": self.pick(TEXTS)}, "statistics": counters}

    def pages(self, snapshot: dict) -> list[dict]:
        def make_response() -> dict:
            token = None if self.chance(0.15) else self.pick(["next", ""])
            return {
                "nextPageToken": token,
                "items": self.items(self.result, [0, 2, 3, 3]),
            }

        page_numbers = self.random.choices(
            [0, 0, 1, 2, 4, 5, 19, 20, 23], k=self.pick([1, 8])
        )
        return [
            {**snapshot, **self.call(make_response()), "page_no": page_no}
            for page_no in page_numbers
        ]

    def lookups(self, days: range) -> list[dict]:
        return [
            {"date_extract": day(n), "video_id": video_id, "part": part}
            | self.call({"items": self.items(self.detail, [0, 1, 1, 1, 2])})
            for n in days
            for video_id in VIDEOS
            for part in ("snippet", "statistics")
            for _ in range(self.pick([0, 1, 2, 4]))
        ]

    def line(self, call: dict) -> str:
        def to_json(value) -> str:
            return json.dumps(
                value, default=lambda v: v.isoformat(), ensure_ascii=self.chance(0.5)
            )

        valid_json = to_json({"unknown": [1, {"a": None}], **call})
        if self.chance(0.7):
            return self.pick([valid_json, f" {valid_json}\t"])
        return self.pick(
            [
                *(
                    "",
                    " \t",
                    "<html>",
                    "{}",
                    "null",
                    "7",
                    f"[{valid_json}]",
                    "{'response': {}}",
                ),
                *(
                    valid_json[: len(valid_json) // 2],
                    valid_json[:-1],
                    f"{valid_json} x",
                    valid_json * 2,
                    f"{valid_json}}}",
                ),
                *(
                    to_json({**call, "response": {"error": error}})
                    for error in (
                        {"code": 403},
                        {"code": "403"},
                        {"code": 4.5},
                        "busy",
                        {},
                        None,
                    )
                ),
                *(
                    to_json({**call, "response": r})
                    for r in ("{}", [], 3, {"items": "none"})
                ),
                *(
                    to_json({**call, "fetch_seq": seq})
                    for seq in (None, "x", 1.5, 2**70)
                ),
                to_json({**call, "date_extract": "2024-02-30"}),
            ]
        )

    def archived(self, file_index: int, snapshot: dict) -> dict:
        hits = self.hits(snapshot)
        if self.chance(0.2):
            hits[0] = {
                **hits[0],
                "date_extract": self.pick([None, "2024-02-30", day(2)]),
            }
        body = make_csv_body(hits, self.pick(["\n", "\r\n"]))
        corrupt_bodies = [
            body + "a,b\n",
            body + '"open',
            f",{body}",
            "",
            make_csv_body([]),
            f"{body}\n",
        ]
        file_date = self.pick(
            [snapshot["date_extract"]] * 8 + [day(11), "2024-02-30", "latest"]
        )
        return {
            **snapshot,
            "object_key": f"{self.pick(['s', '../_a b', 'ю'])}{file_index}/extract_{file_date}.csv",
            "stored_at": NOON + timedelta(hours=self.pick([0, 1])),
            "body": self.pick(
                corrupt_bodies if self.chance(0.25) else [body, body.rstrip("\r\n")]
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    pages = [
        row
        for snapshot in generator.snapshots(range(10, 13))
        for row in generator.pages(snapshot)
    ]
    lookups = generator.lookups(range(10, 13))
    calls = [("search", row) for row in pages] + [("details", row) for row in lookups]
    return {
        "search_requests": [
            {**search, "max_results": 3, "start_date": day(start)}
            for search, start in zip(
                [*SEARCHES[1:], {"search_query": "never loaded", "region_code": "RU"}],
                [-2, 1, 4, 9, 15, 3],
            )
        ],
        "search_pages": generator.with_copies(pages),
        "video_details": generator.with_copies(lookups),
        "landed_lines": [
            {
                "line_id": n,
                "feed": feed,
                "file_name": f"{n % 2}.jsonl",
                "line": generator.line(call),
            }
            for n, (feed, call) in enumerate(calls)
        ],
        "raw_hits": generator.with_copies(
            [
                row
                for snapshot in generator.snapshots(range(7, 14))
                for row in generator.hits(snapshot)
            ]
        ),
        "archive_files": [
            generator.archived(file_index, snapshot)
            for file_index, snapshot in enumerate(generator.snapshots(range(8, 13)) * 2)
        ],
        "staged_hits": [
            generator.fact(snapshot, rank, ["new", "newer", *CHANNELS])
            for snapshot in generator.snapshots(range(8, 12))
            for rank in generator.random.sample(range(1, 9), 4)
        ],
        "channels": [
            {"channel_id": c, "channel_title": generator.pick(TEXTS[:5])}
            for c in CHANNELS
        ],
        "videos": generator.with_copies(
            [
                generator.fact(snapshot, generator.pick(RANKS), CHANNELS)
                for snapshot in generator.snapshots(range(-2, 10))
                for _ in range(generator.pick([1, 2, 12, 25, 25]))
            ]
        ),
    }
