"""Small synthetic input tables covering edge cases: nulls, ties, duplicates and malformed text."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from boxsift.functions.python import resolve_arrow_type
from boxsift.sources.tables import SCHEMAS, table_path

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

CLASSES = [
    ("/ball", "Football"),
    ("/person", "Person"),
    ("/both", "Football"),
    ("/both", "Person"),
    ("/person", "Person"),
    ("/dog", "Dog"),
    (None, "Dog"),
    ("/bike", "Bicycle"),
    ("/bike", "Pushbike"),
    ("/shoe", "Shoe"),
    (None, "Helmet"),
    ("/dog", None),
    ("/nameless", None),
    ("/jar", ' 12" jar,\r\ncorked '),
    ("/wide", "\uff21"),
    ("/astral", "\U0001f600"),
]
LABELS = [label for label, _ in CLASSES] + ["/unlisted", "/PERSON"]
IMAGES = [None, "007", "7", "7 ", "1e3", *(f"i{n}" for n in range(40))]
FILE_NAMES = [
    "a.jpg",
    "A.jpg",
    "",
    ".",
    "..",
    "_b.gz",
    ".c",
    "d e:f?g=%20#h",
    "é" * 127,
    "é" * 128,
    *"klmnopqrst",
]
URLS = [
    f"{site}/{name}"
    for site in ("https://A.example", "http://a.example/x", "ftp://İ.example")
    for name in FILE_NAMES
]
URLS += ["bare.jpg", "x://", "x://y://z"]
TEXTS = [
    None,
    "plain",
    " a\t\u00a0b ",
    "e\u0301",
    'a,"b"',
    '"',
    "\\",
    "x\r\ny",
    "x\n\ny\n",
    "x\ry",
    "#",
    " ",
    "NA",
]
GAPS_US = [
    0,
    0,
    1,
    50_000,
    99_999,
    100_000,
    999_999,
    1_000_000,
    5_000_000,
    9_999_999,
    10_000_000,
    66_000_000,
]
METRIC_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.5,
    1245.0,
    999.5,
    0.00025,
    1e-5,
    32.0,
    0.3125,
    1e16,
    2.675,
]


def write_edge_case_tables(folder: str, seed: int = 0) -> None:
    rng = random.Random(seed)
    generators = (
        _generate_collection_tables,
        _generate_subset_requests,
        _generate_source_files,
        _generate_fetch_journal,
        _generate_dir_entries,
        _generate_archive_lines,
        _generate_progress_events,
        _generate_transfer_reports,
        _generate_training_logs,
    )
    write_tables(
        folder,
        {name: rows for generate in generators for name, rows in generate(rng).items()},
        rng,
    )


def write_empty_tables(folder: str) -> None:
    """Write every table with no rows, except ``class_descriptions``."""
    classes = [(i, *row) for i, row in enumerate(CLASSES)]
    write_tables(
        folder,
        {name: [] for name in SCHEMAS} | {"class_descriptions": classes},
        random.Random(0),
    )


def write_tables(
    folder: str, tables: dict[str, list[tuple]], rng: random.Random
) -> None:
    for name, rows in tables.items():
        struct_array = pa.array(
            rng.sample(rows, len(rows)), resolve_arrow_type(SCHEMAS[name])
        )
        pq.write_table(
            pa.Table.from_struct_array(struct_array), table_path(folder, name)
        )


def _generate_rows(rng: random.Random, n: int, *value_pools: list) -> list[tuple]:
    """Generate ``n`` rows with unique, unordered, non-contiguous IDs and one random value from each pool."""
    return [
        (row_id, *map(rng.choice, value_pools))
        for row_id in rng.sample(range(-5, 3 * n), n)
    ]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30


def _generate_timestamps(rng: random.Random, n: int) -> list[datetime]:
    timestamps = [BASE_TIME]
    for _ in range(n):
        timestamps.append(timestamps[-1] + timedelta(microseconds=rng.choice(GAPS_US)))
    return timestamps


def _generate_collection_tables(rng: random.Random) -> dict:
    coordinates = [None, -0.25, 0.0, 0.0, 0.01, 0.02, 0.03, 0.5, 1.0, 1.5]
    flags = [None, -1, 0, 1]
    sizes = [
        None,
        "12",
        "0012",
        "1,204",
        "unknown",
        "12\n",
        "\u0663",
        "9" * 15,
        "9" * 18,
        "9" * 19,
    ]
    statuses = [200, 200, 200, 200, 204, 304, 399, 400, 599, 600]
    return {
        "class_descriptions": [(3 * i, *row) for i, row in enumerate(CLASSES)],
        "box_annotations": _generate_rows(
            rng,
            500,
            IMAGES + ["i0"] * 20,
            TEXTS,
            LABELS,
            *[coordinates] * 4,
            *[flags] * 3,
        ),
        "image_catalog": _generate_rows(
            rng,
            130,
            [*IMAGES[:-4], "new"],
            [None] * 9 + URLS,
            *[TEXTS] * 4,
            sizes,
            [None, 0, 90],
        ),
        "web_responses": [
            (
                url,
                rng.choice([0, 0, 0, 1, 2, 3, 5]),
                rng.choice(statuses),
                rng.randbytes(rng.choice([0, 5, 9])),
            )
            for url in rng.sample(URLS, len(URLS) - 5)
        ],
    }


def _generate_subset_requests(rng: random.Random) -> dict:
    category_lists = [
        ["Person", "Football"],
        ["Dog", "Shoe", "Dog"],
        ["Helmet"],
        ["Pushbike", "Bicycle"],
        [CLASSES[13][1]],
    ] * 2
    category_lists += [None, [], ["person", None, "Dog", "", "x"]]
    limits = [None, None, 0, 3, -3, 2**63 - 1, -(2**63) + 1]
    paths = [None, "same", "../up", "/top", "a/[b]*", ""]
    return {
        "subset_requests": _generate_rows(
            rng,
            30,
            [None, "sum", "inter", "inter", "Inter"],
            category_lists,
            limits,
            paths,
        )
    }


def _generate_csv_text(
    rng: random.Random, columns: dict[str, list], has_header: bool
) -> str:
    def format_field(value: str | None) -> str:
        should_quote = rng.random() < 0.2 or any(
            char in (value or "") for char in ',"\r\n'
        )
        return (
            '"' + (value or "").replace('"', '""') + '"'
            if should_quote
            else value or ""
        )

    column_names = list(columns)
    if has_header:
        column_names = rng.sample(
            column_names, len(column_names) - (rng.random() < 0.3)
        ) + rng.choices(column_names, k=rng.randrange(2))
    records = [column_names] if has_header else []
    for _ in range(rng.choice([0, 8, 25])):
        values = [*(rng.choice(columns[name]) for name in column_names), None]
        records.append(values[: len(column_names) + rng.choice([0] * 7 + [1, -1])])
    line_ending = rng.choice(["\n", "\r\n"])
    lines = [
        rng.choice(["", "", "", line_ending]) + ",".join(map(format_field, record))
        for record in records
    ]
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def _generate_source_files(rng: random.Random) -> dict:
    coordinates = ["0.5"] * 20 + [
        None,
        "1.",
        ".5",
        "-1E-3",
        "+2",
        "0,25",
        "?",
        "1e999",
        " 1",
        "1d",
        "NaN",
        ".",
        "1\n",
    ]
    key_columns = {"ImageID": IMAGES[:9], "LabelName": LABELS[:7]}
    columns_by_kind = {
        "classes": {"LabelName": LABELS, "Category": TEXTS},
        "boxes": key_columns
        | {
            "XMin": coordinates,
            "XMax": coordinates,
            "YMin": coordinates,
            "YMax": coordinates,
            "Remark": TEXTS,
            "a.`b`": TEXTS,
        },
        "segments": key_columns
        | {
            "MaskPath": TEXTS,
            "BoxID": IMAGES,
            "imageid": TEXTS,
            "line_no": TEXTS,
            "": TEXTS,
        },
        "catalog": {
            "ImageID": IMAGES[:9],
            "OriginalURL": URLS,
            "Author": TEXTS,
            "Title": TEXTS,
            "Remark": TEXTS,
        },
    }
    files = [("classes", "/ball,Football\n/person,Person")]
    for kind, columns in columns_by_kind.items():
        files += [(kind, text) for text in ("", "\ufeff", "\r\n\n", '""\n')]
        files += [
            (kind, _generate_csv_text(rng, columns, kind != "classes"))
            for _ in range(9)
        ]
    for kind in ("paths", "notes", "Notes"):
        files += [
            (kind, "".join(rng.choices("aé\0\n\r\ufeff", k=length)))
            for length in (0, 1, 1, 2, 3, 9, 30)
        ]
    return {
        "source_files": [
            (700 * i - 900, "https://files.example/same.csv", *file)
            for i, file in enumerate(files)
        ]
    }


def _generate_fetch_journal(rng: random.Random) -> dict:
    run_ids = [1, 1, 1, 2, 2, 3]
    statuses = [None, None, None, 200, 200, 404, 429, 600]
    sizes = [None, 0, 10, 2**33, 700]
    durations = [None, *range(0, 300, 11)]
    attempts = _generate_rows(
        rng,
        160,
        run_ids,
        URLS[9:],
        _generate_timestamps(rng, 90),
        statuses,
        [None, "reset", "timeout"],
        sizes,
        durations,
    )
    return {
        "fetch_journal": _add_duplicates(
            rng, [*attempts, (10_000, 4, URLS[0], BASE_TIME, 200, None, 1, 1)]
        )
    }


def _generate_dir_entries(rng: random.Random) -> dict:
    names = ["images", "images", "Images", *FILE_NAMES]
    sizes = [None, 0, 0, 4]
    nested_dirs = [(i, i - 1 if i else None, "deep", True, None) for i in range(40)]
    cycles = [
        (40, 41, "images", True, None),
        (41, 42, "b", True, None),
        (42, 40, "c", True, None),
        (43, 43, "d", True, 0),
    ]
    random_entries = [
        (
            i,
            rng.choice([None, 39, 999, *range(30, i)]),
            rng.choice(names),
            rng.random() < 0.5,
            rng.choice(sizes),
        )
        for i in range(44, 300)
    ]
    return {"dir_entries": nested_dirs + cycles + random_entries}


def _generate_archive_lines(rng: random.Random) -> dict:
    list_lines = [
        "",
        "Name Size",
        "10:20:30 -rw 5 3  a.jpg",
        "7\t4\vb 1 2",
        "6 2 a.jpg\r",
        "5  c",
        "1 2",
        "3 3 ",
    ]
    list_lines += [f"{'9' * 15} 1 c", f"{'9' * 16} 1 2 c", "8 1 d\ne"]
    extract_lines = [
        "Extracting  a.jpg",
        " Extractingc\r",
        "Extracting b 1 2",
        "Extracting",
        "extracting c",
        "Extracting d\ne",
    ]
    archive_names = ["big"] * 20 + [f"pack{n}" for n in range(40)]
    lines = [("list", text) for text in list_lines] + [
        ("extract", text) for text in extract_lines
    ]
    rows = [
        (line_id, name, *line)
        for line_id, name, line in _generate_rows(rng, 200, archive_names, lines)
    ]
    return {
        "archive_lines": [
            *rows,
            (1000, "sound", "list", "2 1 a"),
            (1001, "sound", "list", "2 1 total"),
        ]
    }


def _generate_progress_events(rng: random.Random) -> dict:
    kinds = ["update"] * 16 + ["start", "reset", "unpause", "unpause", "close", "ping"]
    deltas = [None, 0.0, 0.25, 1.0, 2.0, 5.0, -1.5]
    totals = [None] * 12 + [0.0, math.inf, 2.0, 40.0, -3.0]
    delays = [
        timedelta(microseconds=us)
        for us in (0, 5, 9_000_000, 600_000_000, 600_000_001, -900_000_000)
    ]
    events = [
        (
            event_id,
            task_id,
            ts,
            "update" if task_id == 1 and kind == "close" else kind,
            delta,
            total,
            ts + delay,
        )
        for event_id, task_id, ts, kind, delta, total, delay in _generate_rows(
            rng,
            700,
            [1] * 40 + [2] * 15 + list(range(3, 60)),
            _generate_timestamps(rng, 400),
            kinds,
            deltas,
            totals,
            delays,
        )
    ]
    return {"progress_events": _add_duplicates(rng, events)}


def _generate_transfer_reports(rng: random.Random) -> dict:
    transfer_ids = [1] * 20 + list(range(2, 60))
    timestamps = [*_generate_timestamps(rng, 40), BASE_TIME + timedelta(hours=30)]
    counts = [None, 0, 1, 9, 1023, -2]
    sizes = [None, 0, 1, 128, 2**40]
    totals = [None, -1, 0, 1152, 2**50, -2]
    return {
        "transfer_reports": _add_duplicates(
            rng,
            _generate_rows(rng, 250, transfer_ids, timestamps, counts, sizes, totals),
        )
    }


def _generate_training_logs(rng: random.Random) -> dict:
    metric_names = ["loss", "acc", "batch", "Loss", "\uff21", "\U0001f600"]
    metric_maps = [None, [], [("size", 3.0)]] * 4
    for _ in range(40):
        size_entries = rng.choice(
            [[], [("size", None)], [("size", math.inf)], [("size", 32.0)]]
        )
        metric_maps.append(
            [(name, rng.choice(METRIC_VALUES)) for name in rng.sample(metric_names, 4)]
            + size_entries
        )
    params = [
        None,
        (None, None, None),
        (2, 100, 10),
        (0, 101, 10),
        (9, 0, 4),
        (3, 5, 0),
        (1, -5, 2),
    ]
    matrices = [None, [], [None, [], [1, None]], [[1, 2], [3]]]
    run_ids = [1] * 9 + list(range(2, 20))
    hooks = ["batch_end", "batch_end", "epoch_end"]
    return {
        "training_logs": _add_duplicates(
            rng,
            _generate_rows(
                rng,
                300,
                run_ids,
                _generate_timestamps(rng, 50),
                hooks,
                [0, 1, 2],
                params,
                metric_maps,
                matrices,
            ),
        )
    }
