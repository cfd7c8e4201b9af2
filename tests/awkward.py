"""Small synthetic tables with nulls, ties, boundary values, duplicates and deliberately malformed text."""

import json
import math
import random
from datetime import datetime, timedelta

from laytime.schema import CATEGORY_FIELDS, FIELD_TYPES, NUMERIC_FIELDS, SHIPMENT_TYPES
from tests.support import LOW_RISK_FIELDS, make_shipment

_SHIPMENT_COUNT = 240
_STRINGS = [
    None,
    "",
    " ",
    "missing",
    "Rough",
    "Very Rough",
    "Calm",
    "calm",
    "Friday",
    "Saturday",
    "Zürich",
    'a,"b"',
    "it's",
    "😀",
    "\uffee",
]
_INTS = [
    None,
    -1,
    0,
    1,
    2,
    10,
    11,
    15,
    16,
    18,
    20,
    21,
    23,
    24,
    30,
    31,
    180,
    181,
    250,
    251,
    300,
    301,
]
_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -3.5,
    0.0,
    0.1,
    7.0,
    7.01,
    60.0,
    74.9,
    75.0,
    85.0,
    85.5,
    90.0,
    100.0,
    131.0,
]
_SCORES = [
    None,
    math.nan,
    -1.0,
    45.0,
    0.0,
    0.2,
    0.3,
    0.316,
    0.35,
    0.45,
    0.5,
    0.55,
    0.6,
    0.7,
    0.8,
    0.95,
    1.0,
]
_NUMERIC_STRINGS = [
    "",
    " ",
    "7",
    "+07",
    "-0",
    " 12 ",
    "1.0",
    "6400.",
    ".5",
    ".",
    "85E2",
    "1e999",
    "4,5",
    "7d",
    "NaN",
    "0x1F",
    "٣",
    "2147483648",
    "1_0",
    "\t1",
]
_JSON_VALUES = [
    "null",
    "12.0",
    "12.5",
    "1e2",
    "-7",
    "3000000000",
    '"12"',
    '""',
    "true",
    "[1]",
    "{}",
    '"a\\u00e9\\n"',
    "NaN",
]
_ENSEMBLE_MEMBERS = ["tuned_forest", "simple_net", "deep_net", "residual_net"]


def make_edge_case_tables(seed):
    rng = random.Random(seed)
    return {
        "shipments": [
            _random_shipment(rng, shipment_id)
            for shipment_id in range(-5, _SHIPMENT_COUNT)
        ],
        "shipment_csv_lines": [
            {
                "line_id": line_id,
                "file_name": f"delivery_{line_id // 50}.csv",
                "line": _random_csv_line(rng),
            }
            for line_id in range(300)
        ],
        "api_requests": _shuffle_with_duplicates(
            rng,
            [
                {
                    "request_id": request_id,
                    "received_at": _random_timestamp(rng),
                    "body": _random_request_body(rng),
                }
                for request_id in range(300)
            ],
        ),
        "form_posts": _shuffle_with_duplicates(
            rng, [_random_form_post(rng, post_id) for post_id in range(200)]
        ),
        "holdout_scores": _shuffle_with_duplicates(
            rng, list(_random_holdout_scores(rng))
        ),
        "served_scores": _shuffle_with_duplicates(
            rng, [_random_served_score(rng, score_id) for score_id in range(900)]
        ),
        "arrival_reports": _shuffle_with_duplicates(
            rng, [_random_report(rng, report_id) for report_id in range(600)]
        ),
        "model_registry": [
            {"model_name": name, "family": "ML", "metadata": document}
            for name, document in _METADATA_DOCUMENTS.items()
        ],
        "field_options": [
            {"field_name": name, "option_value": value}
            for name in CATEGORY_FIELDS[1:]
            for value in ("Calm", "Rough", "Zürich")
        ],
        "scenarios": [
            {"scenario_name": "unchanged"},
            {
                "scenario_name": "it's stormy",
                "weather_risk_score": 9.0,
                "sea_state": "Rough",
                "vessel_age_years": 21,
            },
            {
                "scenario_name": "",
                "cargo_utilization_pct": 90.0,
                "sea_state": "",
                "days_since_maintenance": 0,
            },
        ],
    }


def _shuffle_with_duplicates(rng, rows):
    """Shuffle the rows and add duplicates, skewed so that one row makes up about a third of the table."""
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_timestamp(rng):
    return datetime(2025, 1, 1) + timedelta(
        days=15 * rng.randint(-6, 6), microseconds=-rng.randint(0, 1)
    )


def _random_shipment_id(rng):
    return 7 if rng.random() < 1 / 3 else rng.randrange(_SHIPMENT_COUNT + 20)


def _random_probability(rng):
    return rng.choice(_SCORES) if rng.random() < 0.6 else rng.random()


def _random_shipment(rng, shipment_id):
    def random_value(dtype):
        if dtype == "double" and rng.random() < 0.5:
            return rng.uniform(0, 12)
        return rng.choice({"string": _STRINGS, "int": _INTS, "double": _DOUBLES}[dtype])

    fields = (
        {}
        if shipment_id % 3 == 0
        else {name: random_value(dtype) for name, dtype in FIELD_TYPES.items()}
    )
    return make_shipment(
        shipment_id,
        shipper_id=rng.choice([None, 1, 1, 1, 2, 3]),
        departed_at=rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        delayed=rng.choice([None, 2, 0, 0, 0, 0, 1, 1, 1]),
        **fields | {"fuel_price_index": 0.1, "freight_rate_index": None},
    )


def _random_csv_line(rng):
    record = make_shipment(_random_shipment_id(rng), crew_size=rng.randint(1, 99))
    cells = [str(record[name]) for name in SHIPMENT_TYPES]
    edge_case_cells = [
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"open',
        '5"',
        '"a"b',
        '"9"',
        "2024-02-30 10:00:00",
        "2024-05-01 24:00:00",
        "2024-5-1 1:2:3",
    ]
    for _ in range(rng.randint(0, 2)):
        cells[rng.choice([0, 2, 3, rng.randrange(len(cells))])] = rng.choice(
            _NUMERIC_STRINGS + edge_case_cells
        )
    line = ",".join(cells)
    return rng.choice(
        [line] * 12
        + ["", " ", ",".join(SHIPMENT_TYPES), line + ",", line[:60], "," * 28]
    )


def _random_request_body(rng):
    members = [(name, json.dumps(value)) for name, value in LOW_RISK_FIELDS.items()]
    rng.shuffle(members)
    name = members[0][0]
    members[:1] = rng.choice(
        [
            members[:1],
            [(name.upper(), "1")],
            [(name, rng.choice(_JSON_VALUES))],
            [(name, rng.choice(_JSON_VALUES))],
            [members[0], (name, rng.choice(_JSON_VALUES))],
            [
                (name, "true"),
                members[0],
                ("extra", '{"crew_size": "x", "a": 1, "a": 2}'),
                ("end_marker", "[1]"),
            ],
        ]
    )
    body = "{" + ", ".join(f'"{key}": {text}' for key, text in members) + "}"
    invalid_bodies = [
        None,
        "",
        "null",
        "12",
        "{}",
        f"[{body}]",
        body[:-1],
        body + "]",
        body + " x",
        body * 2,
        f"{body},{body}",
        body.replace('"', "'"),
    ]
    return rng.choice([body] * 30 + [f"\n {body}\t"] * 3 + invalid_bodies)


def _random_form_post(rng, post_id):
    fields = {name: str(value) for name, value in LOW_RISK_FIELDS.items()}
    fields |= {
        name: rng.choice([None, *_NUMERIC_STRINGS])
        for name in rng.sample(NUMERIC_FIELDS, rng.randint(0, 2))
    }
    return {
        "post_id": post_id,
        "posted_at": _random_timestamp(rng),
        **fields,
        "sea_state": rng.choice(_STRINGS),
    }


def _random_holdout_scores(rng):
    for shipment_id in range(_SHIPMENT_COUNT + 10):
        holdout = rng.choice(["validation", "test"])
        scores = {name: _random_probability(rng) for name in _ENSEMBLE_MEMBERS} | {
            "constant": 0.4,
            "crowded": 0.5 + rng.random() / 1e9,
        }
        scores |= {f"{holdout}_only": rng.random()} if shipment_id < 2 else {}
        for name, probability in scores.items():
            yield {
                "shipment_id": shipment_id,
                "model_name": name,
                "holdout": holdout,
                "probability": probability,
            }


def _random_served_score(rng, score_id):
    scored_at = _random_timestamp(rng)
    return {
        "score_id": score_id,
        "shipment_id": rng.choice([None] + [_random_shipment_id(rng)] * 9),
        "model_name": (
            rng.choice(["tuned_forest", "simple_net", "deep_net", "unregistered"])
            if score_id
            else "once"
        ),
        "scored_at": scored_at,
        "logged_at": scored_at
        + rng.choice(
            [timedelta(0), timedelta(days=7), timedelta(days=7, microseconds=1)]
        ),
        "probability": _random_probability(rng),
        "high_value": rng.choice([None, True, False]),
    }


def _random_report(rng, report_id):
    return {
        "report_id": report_id,
        "shipment_id": _random_shipment_id(rng),
        "reported_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
        "delayed": rng.choice([None, -1, 0, 0, 1, 1]),
    }


_VALID_METADATA = {
    "project_info": {"version": "1.0"},
    "preprocessing": {
        "class_weights": {"0": 0.8, "1": 1.3},
        "numeric_features": ["a", None],
    },
    "best_model": {
        "name": "Trees",
        "optimal_threshold": 0.45,
        "test_metrics": {"recall": 1},
    },
    "model_comparison": [],
}
_MISTYPED_METADATA = {
    "project_info": {"version": 4.0},
    "preprocessing": {"class_weights": [1, 2], "numeric_features": "[1]"},
    "best_model": {"test_metrics": "none", "name": None, "optimal_threshold": "0.5"},
    "model_comparison": {"Model": "a"},
}
_PARTLY_MISTYPED_METADATA = {
    "project_info": [{"version": "1"}, [2]],
    "preprocessing": {"class_weights": [{"1": 2}], "numeric_features": [[1], {}, 3]},
    "best_model": {"test_metrics": [1], "Name": "x", "optimal_threshold": 1},
    "model_comparison": [1],
}
_METADATA_DOCUMENTS = {
    "tuned_forest": json.dumps(_VALID_METADATA, indent=2),
    "simple_net": json.dumps(_MISTYPED_METADATA),
    "deep_net": json.dumps(_PARTLY_MISTYPED_METADATA),
    "cut_off": json.dumps(_VALID_METADATA)[:-3],
    "followed": json.dumps(_VALID_METADATA) + " {}",
    "listed": json.dumps([_VALID_METADATA]),
    "bare": "{}",
    "absent": None,
}
