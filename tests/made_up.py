"""Small edge-case tables for tests. All records, notes and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.config import SCREENING

ROLES = SCREENING.roles
STORED_FEATURES = SCREENING.features.stored
START = datetime(2025, 3, 2, 23, 0, 0, 123456, tzinfo=UTC)
HOT_KEY_ID = "0"

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_SPLIT_SCHEMA = {
    **dict.fromkeys(["id", *ROLES.categoricals], _TEXT),
    **dict.fromkeys(ROLES.numerics, _LONG),
    "bmi": pa.float64(),
    "diagnosis": _LONG,
    "update_timestamp_utc": _TIME,
}
SCHEMAS = {
    "intake_lines": {"file_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
    "intake_records": {"record_id": _LONG, "load_id": _LONG, "received_at": _TIME}
    | dict.fromkeys([*ROLES.columns, "notes"], _TEXT),
    "train_set": _SPLIT_SCHEMA,
    "test_set": _SPLIT_SCHEMA,
    "patient_features": dict.fromkeys(["id", *STORED_FEATURES], _TEXT),
    "feature_updates": {"update_id": _LONG}
    | dict.fromkeys(["id", "change_type", *STORED_FEATURES], _TEXT)
    | {"changed_at": _TIME, "received_at": _TIME},
    "score_requests": {
        "request_id": _LONG,
        "id": _TEXT,
        "requested_at": _TIME,
        "received_at": _TIME,
    }
    | dict.fromkeys(ROLES.numerics, pa.int32())
    | {"bmi": pa.float64()}
    | dict.fromkeys(SCREENING.supplied_roles.categoricals, _TEXT),
    "model_weights": {
        "model_name": _TEXT,
        "model_version": _LONG,
        "feature": _TEXT,
        "category": _TEXT,
    }
    | {"weight": pa.float64()},
    "model_runs": {
        "run_id": _LONG,
        "model_name": _TEXT,
        "model_version": _LONG,
        "started_at": _TIME,
    }
    | {"data_cutoff": _TIME, "branch": _TEXT, "git_sha": _TEXT},
}

COMMON_CATEGORIES = ["Low", "Medium", "High"]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "low",
    "High ",
    "NA",
    "None",
    "nan",
    "é",
    "é",
    "Ａ",
    "😀",
    "it's",
    'a,"b"',
    "\\n",
    "${x}",
    "a\nb",
]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    " 7 ",
    "+5",
    "1e2",
    ".5",
    "5.",
    "-0",
    "INF",
    "-Infinity",
    "NaN",
    "NA",
    "1d",
    "0x10",
]
EDGE_CASE_NUMERIC_STRINGS += ["1,000", "２８", "7\n", "\t7", "1e", "."]
EDGE_CASE_IDS = ["00", "07", "", " 7", "x-1", "9" * 19, "5000\n"]


def write_tables(directory, tables):
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_file(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_file(path, table_name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def make_edge_case_tables():
    rng = random.Random(7)
    records = [_make_raw_record(rng, index) for index in range(230)]
    train, test = _make_splits(rng)
    return {
        "intake_lines": _lines(records),
        "intake_records": rng.sample(records, len(records)),
        "train_set": train,
        "test_set": test,
        "patient_features": _make_patient_features(rng),
        "feature_updates": _make_updates(rng),
        "score_requests": _make_requests(rng),
        "model_weights": _make_weights(rng),
        "model_runs": _make_runs(),
    }


def csv_line(fields, quote_all=False):
    texts = [(field or "").replace("\n", " ") for field in fields]
    quoted = {
        text: '"' + text.replace('"', '""') + '"'
        for text in texts
        if quote_all or set(text) & set(',"')
    }
    return ",".join(quoted.get(text, text) for text in texts)


def _hours_after_start(hours):
    return START + timedelta(hours=hours)


def _random_categories(rng, columns):
    return {
        name: rng.choice(
            EDGE_CASE_CATEGORIES if rng.random() < 0.08 else COMMON_CATEGORIES
        )
        for name in columns
    }


def _features(rng):
    numerics = {"age": rng.randint(50, 95), "education_level": rng.randint(0, 20)}
    numerics |= {
        "bmi": round(rng.uniform(17, 40), 1),
        "cognitive_test_score": rng.randint(30, 100),
    }
    if rng.random() < 0.12:
        numerics["bmi"] = rng.choice([None, math.nan, math.inf, -math.inf, -0.0, 999.0])
    if rng.random() < 0.05:
        numerics["age"] = rng.choice([None, -1, 199])
    return _random_categories(rng, ROLES.categoricals) | numerics


def _random_diagnosis(rng, features):
    margin = (
        ((features["age"] or 70) - 72) / 10
        + 1.5 * (features["smoking_status"] == "High")
        - 0.8
    )
    return rng.random() < 1 / (1 + math.exp(-margin))


def _random_id(rng):
    return (
        HOT_KEY_ID
        if rng.random() < 1 / 3
        else rng.choice([*EDGE_CASE_IDS, *map(str, range(60))])
    )


def _make_raw_record(rng, index):
    features = _features(rng)
    label = (
        "Yes"
        if _random_diagnosis(rng, features)
        else rng.choice(["No"] * 12 + ["yes", "Yes ", "1", "", None])
    )
    for name in ROLES.numerics:
        use_edge_case = name != "education_level" and rng.random() < 0.12
        features[name] = (
            rng.choice(EDGE_CASE_NUMERIC_STRINGS)
            if use_edge_case
            else str(features[name])
        )
    load_metadata = {
        "record_id": 3 * index - 40,
        "load_id": rng.choice([9, 9, 10, 11]) if index else 100,
    }
    return load_metadata | {
        "received_at": _hours_after_start(index),
        **features,
        "diagnosis": label,
        "notes": None,
    }


def _lines(records):
    headers = [name.replace("_", " ").title() for name in ROLES.columns]
    rows = [[record[name] for name in ROLES.columns] for record in records]
    valid_line = csv_line(rows[0])
    note = 'said "fine", twice; ' * 1500
    files = {
        -3: [
            csv_line(headers),
            *map(csv_line, rows[:130]),
            valid_line,
            "",
            valid_line + ",x",
            "a,b",
            'a"b',
            '"open',
            '"a"b',
            " ",
        ],
        4: [
            csv_line(["Nurse’s İ😀 Note", *headers[::-1]], quote_all=True),
            *(csv_line([note, *row[::-1]]) for row in rows[130:134]),
        ],
        5: [
            csv_line(map(str.upper, headers)),
            *(csv_line(row, True) for row in rows[134:]),
            valid_line + ',"',
        ],
        8: [csv_line(headers)],
        9: [
            csv_line([*headers, "Ward Code", "ward-code"]),
            valid_line + ",1,+2",
            valid_line + ", 3 ,2.5",
        ],
        10: [csv_line(headers[1:]), csv_line(rows[1][1:])],
        11: ["", "a,b", "", '"'],
        12: ['"Age"x,BMI', "1,2"],
        13: [',"",Owner\'s', ",,", '"",NA,' + "9" * 19],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, start=2 if file_id == 5 else 0)
    ][::-1]


def _make_splits(rng):
    splits = {"train": {}, "test": {}}
    for patient_id in [*EDGE_CASE_IDS, *map(str, range(330))]:
        features = _features(rng)
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            features = features if rng.random() < 0.6 else _features(rng)
            updated_at = _hours_after_start(24 * rng.randrange(4))
            label = int(_random_diagnosis(rng, features))
            row = {
                "id": patient_id,
                **features,
                "diagnosis": label,
                "update_timestamp_utc": updated_at,
            }
            splits["test" if rng.random() < 0.3 else "train"][
                patient_id, updated_at
            ] = row
    return list(splits["train"].values()), list(splits["test"].values())


def _make_patient_features(rng):
    rows = [
        {"id": patient_id, **_random_categories(rng, STORED_FEATURES)}
        for patient_id in ["", "07", *map(str, range(0, 400, 2))]
    ]
    conflicts = [
        row | {"diabetes": None if row["diabetes"] else "x"} for row in rows[5:40:4]
    ]
    return [
        *rows,
        *rows[:30:3],
        *conflicts,
        *conflicts[:2],
        {"id": "1", **dict.fromkeys(STORED_FEATURES)},
    ]


def _make_updates(rng):
    rows = []
    for update_id in rng.sample(range(-5, 1000), 240):
        change_type = rng.choice(["upsert"] * 7 + ["delete", "delete", "DELETE"])
        values = {
            name: rng.choice(["Low", "Low", "Low", "High", None])
            for name in STORED_FEATURES
        }
        timestamps = {
            "changed_at": _hours_after_start(4 * rng.randrange(60)),
            "received_at": _hours_after_start(update_id),
        }
        rows.append(
            {
                "update_id": update_id,
                "id": _random_id(rng),
                "change_type": change_type,
                **values,
                **timestamps,
            }
        )
    return [*rows, *rows[:20], *[rows[3]] * 100]


def _make_requests(rng):
    rows = []
    for request_id in range(-2, 260):
        requested_at = _hours_after_start(2 * rng.randrange(-5, 130))
        delay = timedelta(hours=1, microseconds=rng.choice([-(10**9), 0, 1, 10**11]))
        timestamps = {
            "requested_at": requested_at if rng.random() < 0.9 else None,
            "received_at": requested_at + delay,
        }
        patient_id = _random_id(rng) if rng.random() < 0.9 else None
        rows.append(
            {"request_id": request_id, "id": patient_id, **timestamps, **_features(rng)}
        )
    nan_only_week_request = rows[0] | {
        "request_id": 900,
        "received_at": _hours_after_start(2000),
        "bmi": math.nan,
    }
    return [*rows, nan_only_week_request, *rows[:25], *[rows[7]] * 130]


def _make_weights(rng):
    rows = []
    for name, version in [
        ("basic", 2),
        ("basic", 10),
        ("custom", 1),
        ("lookup", 3),
        ("lookup", 1),
        ("lookup", 7),
    ]:
        weights = [
            ("intercept", None, -3.0),
            ("intercept", "second", 0.25),
            ("retired_feature", "x", 9.0),
        ]
        weights += [
            ("age", None, rng.uniform(0.03, 0.05)),
            ("education_level", None, -0.02),
        ]
        weights += [("bmi", "ignored", 0.001)]
        weights += (
            [("healthy_lifestyle_score", None, -0.05)] if name == "lookup" else []
        )
        for feature in ROLES.categoricals[:-1]:
            weights += [
                (feature, category, rng.uniform(-0.3, 0.3))
                for category in COMMON_CATEGORIES + rng.sample(EDGE_CASE_CATEGORIES, 8)
            ]
        rows += [
            dict(zip(SCHEMAS["model_weights"], (name, version, *weight), strict=True))
            for weight in weights
        ]
    return rows


def _make_runs():
    runs = [
        (1, "basic", 1, _hours_after_start(0), _hours_after_start(-1), "main", None),
        (2, "basic", 2, _hours_after_start(30), _hours_after_start(24), None, None),
        (
            3,
            "basic",
            10,
            _hours_after_start(80),
            _hours_after_start(100),
            "main",
            "abc",
        ),
        (
            4,
            "basic",
            None,
            _hours_after_start(80),
            _hours_after_start(48),
            "trial",
            "def",
        ),
        (5, "Basic", 1, _hours_after_start(90), _hours_after_start(24), "main", None),
        (6, "basic", 3, _hours_after_start(31), _hours_after_start(24), "main", None),
    ]
    return [dict(zip(SCHEMAS["model_runs"], run, strict=True)) for run in runs]
