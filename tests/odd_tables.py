"""Small input tables covering edge cases. All data, including the malformed text, is synthetic.

The data is skewed: one user rates nearly every item and one cart contains nearly every item. IDs span the full int64
range, values tie wherever possible, and timestamps fall on and immediately around every boundary the jobs use.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from nearshelf.sources.dataset import INPUT_TABLES
from tests.rows import make_arrow_table, at

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

ITEMS = [77, 1, 7, LARGEST, SMALLEST, -3, 0, 2**32 + 1, *range(100, 212)]
USERS = [1024, LARGEST, SMALLEST, -1, 0, 2**32, *range(2000, 2064)]

TITLES = [
    "",
    " padded (1999) ",
    'A "quoted", title (2001)',
    '"',
    '""',
    "back\\slash\\",
    'slash before quote \\" (2001)',
    "two\nlines (1984)",
    "windows\r\nline end",
    "lone\rreturn",
    "#hash (12345) (198)",
    "Twice (1950) (1999) [cut]",
    "Ｗide ～ (１９９９)",
    "🎞 Жук (0007)",
    "null",
    "\ttab",
    "long " * 1500,
]

GOOD_RATING_LINES = [
    "+1024,077,4",
    '"2000","1"," 2.5e0 "',
    "2001,7,.5",
    "2001,7,5.",
    "-1,-0,-0.0",
    f"{LARGEST},{SMALLEST},1E+1",
    "",
]

BAD_RATING_LINES = [
    "user,item,rating",
    "1,2",
    "1,2,3,",
    '1,2,"3',
    '1,2"",3',
    '"1" ,2,3',
    '"1,2",3,4',
    '"1,2",3',
    "1, 2,3",
    "1,2.0,3",
    f"{LARGEST + 1},2,3",
    "١,2,3",
    "1,2,",
    "1,2,NaN",
    "1,2,1e999",
    "1,2,3d",
    "1,2,0x1p3",
    "1,2,\t3",
    "1,2,3\r",
    " ",
    '1,2,"' + '""' * 20_000,
    "," * 20_000,
]

BAD_TITLE_LINES = [
    "item,title",
    "1,",
    '1,""',
    "1",
    "1,a,b",
    '1,a"b',
    '1,"a"b',
    ",a",
    '1,"open',
]

# Covers hidden files, special path and glob characters, and names whose sort order depends on bytewise comparison.
FILE_NAMES = [
    "_first.csv",
    "A b+c%20.csv",
    "a/b:c=d.csv",
    "data[1]*{x}.gz",
    "z～.csv",
    "z🎞.csv",
]

# Start dates of the rating windows used for fitting, testing and updating.
BOUNDARIES = [at(days=243), at(days=304), at(days=364)]

TICK = timedelta(microseconds=1)


def _random_timestamp(rng: random.Random):
    if rng.random() < 0.1:
        return rng.choice(BOUNDARIES) + rng.choice([-1, 0, 1]) * TICK
    return (
        at(days=rng.randrange(0, 365, 7), minutes=rng.randrange(0, 120, 15))
        + rng.choice([0, 0, 1]) * TICK
    )


def _random_item(rng: random.Random) -> int:
    return ITEMS[int(rng.random() ** 3 * 90)]


def _make_rating_log(rng: random.Random) -> list[tuple]:
    ratings = [
        (1024, item, rng.randint(0, 10) / 2, _random_timestamp(rng)) for item in ITEMS
    ]
    ratings += [
        (
            rng.choice(USERS),
            _random_item(rng),
            rng.randint(0, 10) / 2,
            _random_timestamp(rng),
        )
        for _ in range(600)
    ]
    ratings += [
        (1024, 77, rng.choice([4.0, 4.0, 5.0]), at(days=7, minutes=rng.randrange(200)))
        for _ in range(400)
    ]
    ratings += [(3000, item, 0.1, at(days=1)) for item in (901, 902, 903)]
    ratings += [
        (user, item, item % 5 * 1.0, _random_timestamp(rng))
        for user in (3001, 3002, 3003)
        for item in range(100, 106)
    ]
    ratings += [
        (user, 910 + shift, 3.0, at(days=9))
        for shift in range(4)
        for user in USERS[10 + shift : 16 + shift]
    ]
    ratings += [
        (3001, 100, -0.0, at(days=364, hours=5)),
        (3004, 904, 3.0, at(days=350)),
        (2000, 1, -40.0, at(days=363)),
    ]
    ratings += [
        (rng.choice(USERS), 77, rating, at(days=364, hours=9))
        for rating in (None, math.nan, math.inf, -math.inf)
    ]
    ratings += [(None, 77, 5.0, at(days=3)), (1024, None, 5.0, at(days=3))]
    delays = [timedelta(0)] * 6 + [
        timedelta(days=7),
        timedelta(days=7) + TICK,
        timedelta(days=90),
        -TICK,
    ]
    rows = [
        (event_id, *row, row[3] + rng.choice(delays))
        for event_id, row in enumerate(ratings)
    ]
    return rows + rng.choices(rows, k=60)


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _make_rating_lines(rng: random.Random) -> list[tuple]:
    def random_lines(count: int) -> list[str]:
        return [
            f"{rng.choice(USERS[:25])},{_random_item(rng)},{rng.randint(1, 5)}"
            for _ in range(count)
        ]

    files = {
        name: random_lines(40) + GOOD_RATING_LINES + random_lines(10)
        for name in FILE_NAMES
    }
    return _number_lines(
        files
        | {
            "blank.csv": ["", ""],
            "large.csv": random_lines(400),
            "m.csv": random_lines(20) + [""] + BAD_RATING_LINES,
        }
    )


def _make_title_lines(rng: random.Random) -> list[tuple]:
    quoted_titles = [
        '"' + title.replace('"', '""') + '"'
        for title in TITLES
        if title and "\n" not in title
    ]
    files = {
        name: [
            f"{_random_item(rng)},{rng.choice([*quoted_titles, ' plain '])}"
            for _ in range(30)
        ]
        + [""]
        for name in FILE_NAMES
    }
    return _number_lines(files | {"zz.csv": ["77,Never applied", *BAD_TITLE_LINES]})


def _make_movie_titles(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice(ITEMS),
            rng.choice([*TITLES, None, None]),
            at(days=rng.randrange(2)),
        )
        for _ in range(300)
    ]
    return rows + rows[:20]


def _make_user_ratings(rng: random.Random) -> list[tuple]:
    qualifiers = [
        "77",
        "0077",
        "+77",
        "77 ",
        "",
        None,
        "n/a",
        "1.0",
        "7",
        "-3",
        str(LARGEST),
        str(LARGEST + 1),
    ]

    def random_cell() -> tuple:
        rating = rng.choice([1.0, 2.0, 5.0, None, math.nan])
        return (
            rng.choice(qualifiers),
            rating,
            rng.choice([None, at(days=7), at(days=357)]),
        )

    return [
        (user, [random_cell() for _ in range(12)] + [None])
        for user in [*USERS[:20], 4000]
    ] + [(4001, None), (4002, [])]


def _make_stored_model(rng: random.Random) -> list[tuple]:
    neighbor_lists = {}
    for item in ITEMS[:100]:
        length = rng.choice([3, 12, 49, 50, 70])
        entries = [
            (neighbor, rng.choice([0.05, 0.1, 0.1, 0.25, 0.3, 0.4]))
            for neighbor in rng.sample(ITEMS, length)
        ]
        entries.sort(key=lambda entry: -entry[1])
        if rng.random() < 0.4:
            duplicate_id = entries[-1][0]
            invalid_entries = [
                None,
                (None, 0.5),
                (item, 1.0),
                (1, None),
                (7, 0.0),
                (77, -0.2),
                (999, 1.5),
            ]
            entries += rng.sample(
                [
                    *invalid_entries,
                    (duplicate_id, 0.35),
                    (duplicate_id, math.nan),
                    (duplicate_id, math.inf),
                ],
                4,
            )
        neighbor_lists[item] = entries
    chain = rng.sample(range(500, 540), 40)
    for position, item in enumerate(chain):
        neighbor_lists[item] = [
            (neighbor, 0.4)
            for neighbor in chain[max(position - 1, 0) : position + 2]
            if neighbor != item
        ]
    neighbor_lists[77] = [*neighbor_lists[77], (chain[0], 0.01)]
    neighbor_lists |= {ITEMS[100]: None, ITEMS[101]: [], ITEMS[102]: [(None, None)]}
    return [(item, entries, at(days=-30)) for item, entries in neighbor_lists.items()]


def _make_score_requests(rng: random.Random, rating_log: list[tuple]) -> list[tuple]:
    requests = [
        (
            rng.choice([*USERS, 1024, 1024, None, 5]),
            rng.choice([*ITEMS, 77, None, 5]),
            _random_timestamp(rng),
        )
        for _ in range(200)
    ]
    requests += [
        (1024, rng.choice(ITEMS[:12]), at(days=7, minutes=rng.randrange(-20, 220)))
        for _ in range(100)
    ]
    lead_times = [
        timedelta(0),
        TICK,
        -TICK,
        timedelta(days=7),
        timedelta(days=7) + TICK,
    ]
    requests += [
        (row[1], row[2], row[4] - rng.choice(lead_times))
        for row in rng.sample(rating_log, 150)
    ]
    rows = [
        (request_id, *row)
        for request_id, row in enumerate([*requests, (5, 5, at(days=1))])
    ]
    return rows + rows[::9]


def _make_cart_lines(rng: random.Random) -> list[tuple]:
    rows = [(LARGEST, 1024, item, at(days=1)) for item in ITEMS[:112]]
    for cart_id in range(60):
        opened_at = _random_timestamp(rng)
        for _ in range(rng.randint(1, 9)):
            rows.append(
                (
                    cart_id,
                    rng.choice([None, None, *USERS[:9]]),
                    _random_item(rng),
                    opened_at + rng.randrange(3) * TICK,
                )
            )
    rows += [
        (cart_id, None, item, at(days=320))
        for cart_id in range(70, 75)
        for item in (SMALLEST, -3, 7, 101)
    ]
    return (
        rows
        + rows[::11]
        + [
            (80, 1024, None, at(days=2)),
            (81, None, 5, at(days=2)),
            (81, None, 6, at(days=2)),
        ]
    )


def _make_job_calls(rng: random.Random) -> list[tuple]:
    def random_pairs() -> str:
        return ",".join(
            f"{rng.choice(USERS[:8])}:{_random_item(rng)}" for _ in range(6)
        )

    malformed_args = [
        None,
        "",
        ",",
        ",77",
        "77,,1",
        "77, 1",
        "x",
        str(LARGEST + 1),
        "1024:77:1",
        "1024:",
        "1024:77,x",
        "77\n",
    ]
    calls = [
        ("score", random_pairs(), k) for k in (1, 1, 2, 3, 20, 2**31 - 1, 0, -1, None)
    ]
    calls += [
        ("score", "1024:77,+1024:077,,", 2),
        ("score", "77", 2),
        ("SCORE", "1024:77", 2),
        (None, "77", None),
    ]
    calls += [
        ("recommend", argument, -1)
        for argument in ("77", "1,7,+07,5,,", f"{SMALLEST},{LARGEST}", "1024:77", "5")
    ]
    calls += [
        (job, argument, 5)
        for job in ("score", "recommend")
        for argument in malformed_args
    ]
    return [(call_id, *call) for call_id, call in enumerate(calls)]


def _make_erasure_requests() -> list[tuple]:
    user_ids = [LARGEST, SMALLEST, 0, 2001, 2001, None, 404]
    rows = [
        (erasure_id, user, at(days=340)) for erasure_id, user in enumerate(user_ids)
    ]
    return rows + rows[:2]


def make_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    rating_log = _make_rating_log(rng)
    tables = {
        "rating_log": rating_log,
        "rating_lines": _make_rating_lines(rng),
        "title_lines": _make_title_lines(rng),
        "movie_titles": _make_movie_titles(rng),
        "user_ratings": _make_user_ratings(rng),
        "stored_model": _make_stored_model(rng),
        "score_requests": _make_score_requests(rng, rating_log),
        "cart_lines": _make_cart_lines(rng),
        "job_calls": _make_job_calls(rng),
        "erasure_requests": _make_erasure_requests(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
