"""Generate a small dataset of edge cases and invalid input. All data, including the corrupted text, is synthetic.

Low site and timestamp cardinality forces key collisions among files, archives, deliveries and the store.
"""

import gzip
import math
import random

from tests.support.deliveries import (
    BUCKET,
    CATALOG,
    CSV_HEADER,
    day,
    build_s3_event,
    build_landing_rows,
    build_queue_response,
    build_sidecar,
    build_site_row,
    build_tar_archive,
)

SITES = ["A", "a", "A ", "", "007", "Ōhau", "new", "newer"]
SERIES = [
    ("east", "orbit", "", ""),
    ("east", "tape", "none", "none"),
    ("CO", "lab", "W1", "bottles"),
    ("Co", "lab", "W2", "bottles"),
]
UNKNOWN_SERIES = [
    ("east", "lab", "", ""),
    ("co", "lab", "W9", "jars"),
    ("CO", "lab", "W1", ""),
    ("CO", "guess", "", ""),
]
NUMBERS = [
    "1",
    "-0.00",
    "+.5",
    "5.",
    "1E3",
    "0.0000005",
    "0.0000025",
    "0.0078125",
    "1e-320",
    "123456789012.3456789",
]
BAD_NUMBERS = [
    "",
    "nan",
    "NaN",
    "-nan",
    "Inf",
    "1e999",
    " 1",
    "1d",
    "0x10",
    "1_0",
    "١",
    ".",
    '"1,5"',
]
BAD_LINES = [
    " ",
    "a,b",
    "a,b,c,",
    'a"b,1,1',
    '"a"b,1,1',
    '"open,1,1',
    "2025-02-30T00:00:00Z,1,1",
    "2025-01-01T24:00:00Z,nan,",
    "2025-01-01 00:00:00Z,1,1",
    "2025-01-01T00:00:00,1,1",
]
TIMESTAMP_FORMATS = [
    "2025-01-{:02}T01:00:00Z",
    "2025-01-{:02}T1:00:00Z",
    "2025-01-{:02}T01:00:00.25Z",
    '"2025-01-{:02}T01:00:00,5Z"',
    "2025-01-{:02}T00:59:59.9999996Z",
    "2025-01-{:02}T14:00:00+13:00",
    "2025-01-{:02}T01:00:00-00:00",
]
BAD_SIDECARS = [
    "",
    "null",
    "[]",
    "{} {}",
    '{"type": "Point",}',
    '{"type": "point", "coordinates": [1, 2]}',
    '{"type": "Point", "coordinates": [1, 2, 3]}',
    '{"type": "Point", "coordinates": ["1", 2]}',
    '{"type": "Point", "coordinates": [1, 2], "properties": {"siteID": 7}}',
]


def _generate_csv_text(rng: random.Random) -> str:
    days = rng.sample(range(1, 9), rng.choice([0, 2, 3, 3, 4, 4, 5, 8]))
    if days and rng.random() < 0.25:
        days.append(days[0])
    formats = rng.choice(
        [TIMESTAMP_FORMATS[:1], TIMESTAMP_FORMATS[:3], TIMESTAMP_FORMATS]
    )
    lines = [
        f"{rng.choice(formats).format(n)},{rng.choice(NUMBERS)},{rng.choice(NUMBERS[:3])}"
        for n in days
    ]
    if rng.random() < 0.12:
        bad_number_line = f"2025-03-01T00:00:00Z,{rng.choice(BAD_NUMBERS + NUMBERS)},{rng.choice(BAD_NUMBERS)}"
        for line in rng.sample(
            [bad_number_line, rng.choice(BAD_LINES)], rng.randint(1, 2)
        ):
            lines.insert(rng.randint(0, len(lines)), line)
    header = rng.choice(
        [
            CSV_HEADER,
            CSV_HEADER,
            "﻿t,v,e",
            't,"v (x), ((ppm)) ()",e',
            "2025-01-01T01:00:00Z,1,1",
        ]
    )
    return rng.choice(["\n", "\r\n", "\n\n"]).join([header, *lines]) + rng.choice(
        ["", "\n", "\r"]
    )


def _generate_sidecar_text(rng: random.Random) -> str:
    if rng.random() < 0.06:
        return rng.choice(BAD_SIDECARS)
    type_id, method, sample, system = rng.choice(
        UNKNOWN_SERIES if rng.random() < 0.06 else SERIES
    )
    height = rng.choice([0, 0, -0.0, 12.5, None])
    text = build_sidecar(
        rng.choice(SITES),
        type_id,
        method,
        sampleID=sample,
        systemID=system,
        height=height,
    )
    return rng.choice(
        [text, text.replace('"siteID"', '"siteID": "shadowed", "SITEid"')]
    )


def _folder(rng: random.Random) -> dict[str, str]:
    files = {}
    for stem in rng.sample(
        ["a", "a b", "a+1", "a.csv", "B", "_c", ".d", "é", "￮", "😀", ""],
        rng.randint(0, 6),
    ):
        files[f"{stem}.csv"] = (
            _generate_csv_text(rng)
            if rng.random() > 0.05
            else rng.choice(["", "\r\n\n"])
        )
        if rng.random() > 0.03:
            files[f"{stem}.json"] = _generate_sidecar_text(rng)
    for name in rng.sample(
        ["x.CSV", "old/a.csv", "old/a.json", "lone.json", "a.csv.bak"],
        rng.randint(1, 2),
    ):
        files[name] = _generate_sidecar_text(rng)
    return files


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    intact_archive = build_tar_archive(_folder(rng))
    contents = [
        build_tar_archive({f"./{name}": text for name, text in _folder(rng).items()})
        for _ in range(45)
    ]
    contents += [
        b"",
        intact_archive[:-4],
        gzip.decompress(intact_archive),
        build_tar_archive({}),
        build_tar_archive({"./": None}),
    ]
    key_templates = [
        "{}.tar.gz",
        "{}.tar.gz",
        "df.{}.tar.gz",
        "df.{} copy.tar.gz",
        "DF.{}.tar.gz",
        "in/df.{}.tar.gz",
    ]
    return [
        (rng.choice(key_templates).format(n), BUCKET, day(rng.randint(1, 12)), data)
        for n, data in enumerate(contents)
    ]


def _generate_poll_rows(rng: random.Random, keys: list[str]) -> list[tuple]:
    def generate_event() -> dict:
        return build_s3_event(rng.choice(keys))

    responses = [build_queue_response([generate_event()]) for _ in range(90)] + [
        None,
        "",
        " ",
        "{}",
        '{"Messages": []}',
        '{"Messages": [{"Body": {"Records": []}}]}',
        '{"Messages": [{"Body": "[]"}]}',
        '{"Messages": [{"Body": "{}"}]}',
        build_queue_response([generate_event()])[:-3],
        build_queue_response([generate_event()]) + "x",
        build_queue_response([generate_event()], receipt=None),
        build_queue_response(
            [7, None, generate_event()], [generate_event(), generate_event()]
        ),
        build_queue_response(
            [build_s3_event("unknown.tar.gz"), build_s3_event("second.tar.gz")]
        ),
        build_queue_response([build_s3_event(keys[0], bucket="other.invalid")]),
        build_queue_response([build_s3_event(keys[1], name="ObjectRemoved:Delete")]),
        build_queue_response([build_s3_event(keys[2], name="objectcreated:Put")]),
        build_queue_response([build_s3_event(None)]),
        build_queue_response([build_s3_event(5)]),
    ]
    rng.shuffle(responses)
    return [
        (n, day(rng.randint(1, 5), hours=rng.choice([0, 12, 23])), text)
        for n, text in enumerate(responses)
    ]


def _generate_staged_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for delivery_id in range(-3, 110):
        ids = [
            rng.choice(SITES[:3] + SITES),
            *rng.choice(SERIES[:1] * 12 + SERIES * 4 + UNKNOWN_SERIES),
        ]
        received_at = day(rng.randint(3, 5), hours=rng.choice([0, 11, 23]))
        for row_no in range(1, rng.choice([2, 3, 4, 14])):
            obs_time = day(
                rng.randint(-45, 30),
                hours=1,
                microseconds=rng.choice([0, 0, 0, 0, 250_000]),
            )
            row = [
                delivery_id,
                row_no,
                received_at,
                *ids,
                obs_time,
                float(rng.choice(NUMBERS)),
                rng.choice([0.5, -0.0]),
            ]
            if rng.random() < 0.04:
                row[rng.randrange(3, 11)] = None
            if rng.random() < 0.02:
                row[rng.choice([9, 10])] = rng.choice([math.nan, math.inf, -math.inf])
            rows += [tuple(row)] * rng.choice([1, 1, 1, 3])
    rows.append(
        (
            200,
            1,
            day(3),
            "A",
            "Co",
            "lab",
            "W2",
            "bottles",
            day(-21_000, microseconds=1),
            1.0,
            1.0,
        )
    )
    rng.shuffle(rows)
    return rows


def _generate_observation_rows(rng: random.Random) -> list[tuple]:
    """Generate observations that include orphaned foreign keys: site 7 (the next free site key), type 9 and sample 9."""
    rows = [
        (6, 1, 1, 1, day(-800), 1.0, 1.0),
        (6, 1, 1, 1, day(-21_000, microseconds=5), 1.0, 1.0),
    ]
    for site_pk in (1, 2, 3, 4, 7):
        for series in [
            (1, 1, 1),
            (1, 2, 1),
            (2, 3, 2),
            (2, 3, 3),
            (2, 1, 9),
            (3, 3, 4),
            (9, 1, 1),
        ]:
            for day_number in rng.sample(range(-50, 9), rng.choice([1, 5, 40, 40])):
                obs_time = day(
                    day_number, hours=1, microseconds=rng.choice([0] * 9 + [250_000])
                )
                value = rng.choice(
                    [math.nan, math.inf] + [float(text) for text in NUMBERS[:8]] * 6
                )
                rows.append(
                    (
                        site_pk,
                        *series,
                        obs_time,
                        value,
                        rng.choice([0.5, 0.5, 1.0, 0.0, -1.0]),
                    )
                )
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    folders = {f"{rng.choice('bBé')}{n}": _folder(rng) for n in range(60)}
    folders |= {
        f"again {n} {name}": folders[name]
        for name in list(folders)[:3]
        for n in range(3)
    }
    locations = [(-40.25, 170.5), (170.6, -40.25), (170.501, -40.25), (181, 0)]
    folders["moves"] = {
        f"{site}{n}.json": build_sidecar(site, coordinates=location)
        for site in "aZ"
        for n, location in enumerate(locations)
    }
    archives = _generate_archive_rows(rng)
    return CATALOG | {
        "type_methods": [*CATALOG["type_methods"], (1, 1), (4, 1)],
        "obs_samples": [*CATALOG["obs_samples"], (5, 4, "W9")],
        "sites": [
            build_site_row(site_pk, site_id)
            for site_pk, site_id in enumerate(SITES[:6], 1)
        ],
        "observations": _generate_observation_rows(rng),
        "visual_observations": [
            (site_pk, day(1), "picture.invalid/1", "two\nlines")
            for site_pk in (1, 5, 6, 8)
        ],
        "landing_files": build_landing_rows(folders),
        "spool_archives": archives,
        "queue_polls": _generate_poll_rows(rng, [archive[0] for archive in archives]),
        "staged_observations": _generate_staged_rows(rng),
    }
