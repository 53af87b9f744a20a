"""Builders for small input tables. All rows are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from straphanger.functions.clock import WEEKDAYS
from straphanger.operators.taps import get_ride_records
from straphanger.session import create_small_df
from straphanger.settings import CATEGORICAL_FEATURES, MODEL_NAMES
from straphanger.sources.schemas import INPUT_TABLE_SCHEMAS
from straphanger.sources.tables import table_path

# Start of the daylight saving time gap in the test session's time zone.
DEPARTURE = datetime(2024, 3, 10, 2, 0, 0)


def make_records(table, *rows):
    """Convert tuples, given in the input table's column order, to dicts."""
    columns = [field.split()[0] for field in INPUT_TABLE_SCHEMAS[table].split(",")]
    return [dict(zip(columns, row, strict=True)) for row in rows]


BUS_TYPES = make_records(
    "bus_types",
    ("105", "08", "two seats", 2, True),
    ("115", "08", "five seats", 5, True),
    ("110", "08", "seats undecided", None, True),
    ("201", "08", "subway", None, False),
    ("105", "11", "other agency", 15, False),
)


def make_df(spark, table, rows):
    return create_small_df(spark, rows, INPUT_TABLE_SCHEMAS[table])


def write_rows(path, rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), path)


def write_tables(folder, tables):
    for name, rows in tables.items():
        write_rows(table_path(str(folder), name), rows, INPUT_TABLE_SCHEMAS[name])
    return str(folder)


def make_tap(tap_id, board_offset, alight_offset, departure=DEPARTURE, **overrides):
    """Build a valid card tap record. Offsets are in seconds after the bus departs."""
    return {
        "tap_id": tap_id,
        "agency_id": "08",
        "bus_type_code": "105",
        "route_id": "R1",
        "vehicle_id": "V1",
        "depart_datetime": departure,
        "board_stop_id": "S1",
        "board_datetime": departure + timedelta(seconds=board_offset),
        "alight_stop_id": "S2",
        "alight_datetime": (
            None
            if alight_offset is None
            else departure + timedelta(seconds=alight_offset)
        ),
        "usertype_code": "04",
        "settled_at": departure + timedelta(hours=5),
        **overrides,
    }


def make_ride_records(spark, taps):
    return get_ride_records(
        make_df(spark, "card_taps", taps), make_df(spark, "bus_types", BUS_TYPES)
    )


def make_skewed_taps(seed, count=400, span_seconds=60, mixed_seats=False):
    """Generate taps with many ties, null or invalid alighting times, and half the rows on one trip."""
    rng, taps = random.Random(seed), []
    for tap_id in rng.sample(range(-count, 9 * count), count):
        trip = 0 if rng.random() < 0.5 else rng.randrange(12)
        board_offset = rng.randrange(span_seconds)
        duration = rng.choice(
            [None, -5, 0, *(rng.randrange(1, span_seconds // 3 + 2) for _ in range(12))]
        )
        taps.append(
            make_tap(
                tap_id,
                board_offset,
                None if duration is None else board_offset + duration,
                DEPARTURE + timedelta(days=15 * (trip // 3)),
                vehicle_id=f"V{trip % 3}",
                bus_type_code=("105", "115")[
                    rng.randrange(2) if mixed_seats else trip % 2
                ],
                route_id=rng.choice(["R1", "R1", "R2"]),
                board_stop_id=rng.choice(["S1", "S2", "S3", "S4", "S5"]),
                alight_stop_id=rng.choice(["S1", "S2", None]),
            )
        )
    return taps


def make_ride(row_id, boarded_at=datetime(2024, 6, 3, 8), **overrides):
    """Build a valid roster row."""
    return {
        "row_id": row_id,
        "file_date": boarded_at.date(),
        "trip_round_id": f"V1_{boarded_at:%Y%m%d%H}0000",
        "route_id": "R1",
        "board_stop_id": "S1",
        "alight_stop_id": "S2",
        "board_datetime": boarded_at,
        "weekday": WEEKDAYS[boarded_at.weekday()],
        "hour": boarded_at.hour,
        "is_holiday": False,
        "weather": "맑음",
        "headway_sec": 300.0,
        "bus_type_code": "115",
        "bus_type_name": "trunk",
        "seat_capacity": 25,
        "usertype_code": "01",
        "usertype_name": "general",
        "is_standing": "N",
        "standing_seconds": 0.0,
        "sample_count_route_segment_hour": 50,
        **overrides,
    }


def make_learnable_roster(count=1500, seed=1):
    """Generate rides where standing depends on the hour and, non-monotonically, on the boarding stop ID."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        boarded_at = datetime(2024, 10, 27) + timedelta(
            days=rng.randrange(9) * 5, hours=row_id % 24
        )
        board_stop = rng.randrange(8)
        alight_stop = rng.randrange(3)
        is_standing = rng.random() < (
            0.9 if board_stop % 2 and boarded_at.hour > 5 else 0.05
        )
        rows.append(
            make_ride(
                row_id,
                boarded_at,
                route_id=(
                    "NEW"
                    if boarded_at.month == 12 and row_id % 20 == 0
                    else f"R{row_id % 2}"
                ),
                board_stop_id=f"S{board_stop}",
                alight_stop_id=None if row_id % 50 == 0 else f"S{alight_stop}",
                headway_sec=None if row_id % 30 == 1 else float(rng.randrange(60, 900)),
                is_standing="Y" if is_standing else "N",
                standing_seconds=(
                    100.0 + 200 * alight_stop + rng.randrange(40)
                    if is_standing
                    else 0.0
                ),
                sample_count_route_segment_hour=(3, 50, 400)[board_stop % 3],
            )
        )
    return rows


def write_daily_files(folder, rows):
    """Write roster rows to one Parquet file per ``file_date``."""
    folder.mkdir(exist_ok=True)
    schema = INPUT_TABLE_SCHEMAS["roster"].replace("file_date date,", "")
    for day in {row["file_date"] for row in rows}:
        daily_rows = [row for row in rows if row["file_date"] == day]
        write_rows(folder / f"roster_{day:%Y%m%d}.parquet", daily_rows, schema)
    return str(folder)


def make_run_file(run_ts, file_name, content):
    text = content if isinstance(content, str) else json.dumps(content, indent=1)
    return {
        "file_path": f"runs/{run_ts}/{file_name}",
        "run_ts": run_ts,
        "file_name": file_name,
        "file_text": text,
    }


def _inject_edge_cases(rng, row, edge_cases, probability):
    return row | {
        k: rng.choice(values)
        for k, values in edge_cases.items()
        if rng.random() < probability
    }


def _make_edge_case_taps(rng):
    missing_values = [None, "", "  ", "~", " NULL "]
    edge_cases = {
        "agency_id": [*missing_values, "11", "8", " 08"],
        "bus_type_code": [*missing_values, "110", "201", "999", "115 "],
        "route_id": [*missing_values, "null", "R3", "R9", " R1 "],
        "vehicle_id": [*missing_values, " V0", "\tV0"],
        "depart_datetime": [None, datetime(2024, 3, 9, 23, 59, 59)],
        "board_stop_id": [*missing_values, "S9"],
        "board_datetime": [datetime(1969, 12, 31, 23, 30), datetime(2025, 6, 1)],
        "alight_stop_id": missing_values,
        "usertype_code": [*missing_values, "01", "02", "05", "06", "99"],
        "settled_at": [
            DEPARTURE + timedelta(days=90),
            DEPARTURE + timedelta(days=1, seconds=30),
        ],
    }
    taps = [
        _inject_edge_cases(rng, row, edge_cases, 0.08)
        for row in make_skewed_taps(5, mixed_seats=True)
    ]
    return taps + rng.choices(taps, k=60) + [taps[0]] * 100


def _make_edge_case_roster(rng):
    edge_cases = {
        "route_id": ["", " ", "\U0001f68c", "Ａ"],
        "alight_stop_id": [None, ""],
        "board_datetime": [
            datetime(2024, 12, 1),
            datetime(2024, 11, 30, 23, 59, 59),
            DEPARTURE,
        ],
        "hour": [24, 300, 2**40],
        "is_holiday": [True],
        "weather": ["", " 맑음", 'a "quoted"\\ word\n', "비"],
        "headway_sec": [None, 0.0, 30000.5],
        "bus_type_code": ["105", "110"],
        "seat_capacity": [20, 999],
        "usertype_code": ["04", "99"],
        "is_standing": ["y", "Y ", ""],
        "standing_seconds": [None, -1.0, 12.0],
        "sample_count_route_segment_hour": [0, 1, 9, 10, 99, 100, 2**33],
    }
    rows = [
        _inject_edge_cases(rng, row, edge_cases, 0.05)
        for row in make_learnable_roster(500)
    ]
    return rows + [row | {"row_id": -1 - row["row_id"]} for row in rows[:20]]


def _make_edge_case_scores(rng):
    edge_cases = {
        "sample_count": [None, 0, 9, 10, 100],
        "is_standing": [None, "y"],
        "standing_seconds": [None, 120.0, 300.0],
        "proba": [None, 0.0, 0.15, 0.3, 0.5, 0.7, 1.0],
        "predicted_seconds": [None, -4.0, 300.0],
    }
    rows = [
        (n, version, f"R{n % 5}", n % 4, f"0{n % 6}", 40, "NNY"[n % 3])
        + (n * 7.0, rng.random(), n * 9.0)
        for n in range(90)
        for version in ("v1", "v10", "v2")
        if rng.random() < 0.9
    ]
    rows += [(1, "one class", "R1", 1, "04", 40, "N", 0.0, 0.2, None)]
    scores = [
        _inject_edge_cases(rng, row, edge_cases, 0.2)
        for row in make_records("holdout_scores", *rows)
    ]
    return scores + rng.choices(scores, k=40)


def _make_edge_case_requests(rng):
    invalid_ids = [None, "", " S1", "undefined", "S9"]
    edge_cases = {
        "route_id": invalid_ids,
        "board_stop_id": invalid_ids,
        "alight_stop_id": invalid_ids,
    }
    rows = [
        (
            n,
            DEPARTURE + timedelta(minutes=n * 37 - 900),
            f"R{n % 2}",
            f"S{n % 6}",
            "S1",
            "x" * n,
        )
        for n in range(150)
    ]
    requests = [
        _inject_edge_cases(rng, row, edge_cases, 0.1)
        for row in make_records("scan_requests", *rows)
    ]
    return requests + rng.choices(requests, k=30)


def _make_edge_case_run_files():
    # Synthetic run files; several are deliberately malformed.
    def make_metrics(auc, mae, **extra_fields):
        return {
            "n_estimators": 100,
            "model_a": {"auc": auc},
            "model_b": {"mae": mae},
            **extra_fields,
        }

    def make_gains(gains_a, gains_b):
        return {
            "feature_importance_a_gain": gains_a,
            "feature_importance_b_gain": gains_b,
        }

    def make_sample(sample_id, sample_type="common", proba=0.25):
        outputs = {
            "model_a_proba_standing": proba,
            "model_a_is_standing": "N",
            "model_b_predicted_standing_seconds": 80.5,
        }
        raw_input = {"route_id": "007", "weather": "비", "hour": 8, "headway_sec": 61}
        return dict(
            sample_id=sample_id,
            sample_type=sample_type,
            raw_input=raw_input,
            expected_output=outputs,
        )

    def make_response(sample_id, proba=0.2500004, is_standing="N", seconds=80.504):
        return {
            "sample_id": sample_id,
            "proba": proba,
            "is_standing": is_standing,
            "seconds": seconds,
        }

    metrics = [
        make_metrics(
            0.9,
            100,
            learning_rate=0.05,
            num_leaves=63,
            train_rows_a=2**40,
            surprise=[1, {}],
        ),
        make_metrics(
            0.9, 90, num_leaves_a=127, num_leaves=63, features=["hour", "weather"]
        ),
        make_metrics(
            0.8,
            90,
            n_estimators=300,
            **make_gains({"hour": 2, "b": 2.0, "a": None}, {"hour": 0}),
        ),
        make_metrics(
            0.7, 120, dataset_label="x", **make_gains({"hour": 0.0, "Hour": 1.5}, {})
        ),
        make_metrics(
            0.7,
            None,
            dataset_label="x",
            n_estimators=1,
            **make_gains({"hour": 5}, {"hour": 1}),
        ),
        make_metrics(
            0.6,
            130,
            dataset_label="x",
            n_estimators=None,
            **make_gains({"hour": 5}, None),
        ),
        {
            "train_rows_a": 90,
            "model_a": {"trees": 30, "fit_seconds": 2},
            "model_b": None,
        },
        {},
        "",
        "null",
        '[{"n_estimators": 5}]',
        '{"n_estimators": 5, "model_a": {"auc": 0.9',
        '{"n_estimators": 5} and more',
        '{"n_estimators": 5}{"n_estimators": 6}',
        "{'n_estimators': 5}",
    ]
    log_lines = [
        "[notice] started",
        "[10]\ttrain's binary_logloss: 0.5\tvalid's binary_logloss: 0.6",
        "[10]\ttrain's binary_logloss: 0.1\tvalid_0's binary_logloss: 0.1",
        "[20]\tvalid_0's binary_logloss: 4e-1\tvalid's binary_logloss: 0.9",
        "[49]\tvalid's binary_logloss: 0.4",
        "[50]\tvalid's binary_logloss: 0.45",
        "[60]\tvalid's binary_logloss: 0.2",
        "[70]\tvalid's binary_logloss: 0.1s: .9",
        " [80]\tvalid's binary_logloss: 0.1",
        "[90]\tValid's binary_logloss: 0.1",
        "[99999999999]\tvalid's l2: 1",
        "[007]\tvalid's l2: 1.5E+3\ttrain's l2: 900",
        "[8]\tvalid's l2: 14.",
    ]
    categories_json = (
        '[["R1", 7, "R1", null], [" 007", "a:b"], [], ["Mon"], ["\\ube44", "맑음"]]'
    )
    samples = [
        make_sample("a"),
        make_sample("a", proba=0.9),
        make_sample(None),
        make_sample("b", None),
        None,
    ]
    samples += [
        make_sample("c"),
        make_sample("d"),
        make_sample("e"),
        {"sample_id": "f"},
    ]
    responses = [
        make_response("a"),
        make_response("a", 0.9),
        make_response("b", is_standing="Y"),
        make_response("c", seconds=None),
    ]
    responses += [make_response("d", 0.250002), make_response("A"), make_response("f")]
    return [
        *(
            make_run_file(f"r{n}", "metrics.json", content)
            for n, content in enumerate(metrics)
        ),
        make_run_file("r0", "train_log.txt", "\n".join(log_lines)),
        make_run_file("no record", "train_log.txt", "\r\n".join(log_lines) + "\r\n"),
        make_run_file("r6", "model_a.txt", f"tree\nname: x\n\ntag:{categories_json}\n"),
        make_run_file("r6", "model_b.txt", f"\ufefftag:{categories_json}\r\n \r\n"),
        make_run_file("r7", "model_a.txt", f"tree\ntag:{categories_json[:-1]}"),
        make_run_file("r7", "model_b.txt", 'tree\ntag:[["R1"], ["S1"]]\n'),
        make_run_file("r8", "model_a.txt", f"tag:{categories_json}\nend of file\n"),
        make_run_file("r8", "model_b.txt", ""),
        make_run_file("r6", "golden_test_samples.json", samples),
        make_run_file("r6", "golden_backend.json", responses),
        make_run_file("r7", "golden_test_samples.json", json.dumps(samples)[:-1]),
        make_run_file("r7", "golden_backend.json", [make_response("a")]),
        make_run_file("r8", "golden_test_samples.json", make_sample("a")),
        make_run_file("r9", "golden_test_samples.json", [make_sample("a")]),
        make_run_file("r9", "golden_backend.json", [make_response("a")]),
    ]


def make_lookup_tables():
    def make_report(station, offset_minutes, weather):
        return (station, DEPARTURE + timedelta(minutes=offset_minutes), weather)

    categories = dict(
        zip(
            CATEGORICAL_FEATURES,
            (["R1", "R0"], ["S1", "S3", "S99"], ["S0", "S1", ""], WEEKDAYS),
        )
    )
    categories |= {"weather": ["맑음"], "colour": ["red"]}
    return {
        "bus_types": BUS_TYPES,
        "user_types": make_records(
            "user_types", ("01", "general"), ("02", "child"), ("04", "senior")
        ),
        "holidays": make_records(
            "holidays", *[(DEPARTURE.date(), None)] * 2, (date(2024, 11, 1), "x")
        ),
        "bus_routes": make_records(
            "bus_routes",
            ("R1", "08", "one"),
            ("R1", "11", "county one"),
            ("R2", "08", None),
            ("R3", "11", "county three"),
        ),
        "bus_stops": make_records(
            "bus_stops",
            ("S1", "a", "W1"),
            ("S2", "a", "W2"),
            ("S3", None, None),
            ("S4", "", "W9"),
        ),
        "weather_reports": make_records(
            "weather_reports",
            make_report("W1", -9000, "old"),
            make_report("W1", 0.5, "비"),
            make_report("W1", 0.5, "눈"),
            make_report("W1", 0.5, "눈"),
            make_report("W1", 0.75, None),
            make_report("W1", 60, ""),
            make_report("W2", 20 * 24 * 60, "starts late"),
        ),
        "served_codes": make_records(
            "served_codes",
            *(
                (model, feature, value, 10 * offset + code)
                for offset, model in enumerate((*MODEL_NAMES, "model_c"))
                for feature, values in categories.items()
                for code, value in enumerate(values)
                if (model, value) != ("model_b", "S3")
            ),
        ),
    }


def odd_tables():
    """Build small versions of all input tables with nulls, duplicates, ties, padding and malformed values."""
    rng = random.Random(7)
    return {
        "card_taps": _make_edge_case_taps(rng),
        "roster": _make_edge_case_roster(rng),
        "holdout_scores": _make_edge_case_scores(rng),
        "scan_requests": _make_edge_case_requests(rng),
        "run_files": _make_edge_case_run_files(),
        **make_lookup_tables(),
    }
