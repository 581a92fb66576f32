"""Small sample tables covering data quality edge cases. All data, including the corrupted files, is synthetic."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources.feeds import (
    ALL_FEEDS,
    HOLIDAYS,
    OIL,
    SALES,
    STORES,
    TRANSACTIONS,
    Feed,
)

SALES_HEADER = "id,date,store_nbr,family,sales,onpromotion"
NORMALISED_SALES = "id bigint, date date, store_nbr bigint, family string, sales double, onpromotion int"
NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)

_TEXT = pa.string()
_INT = pa.int32()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_SCHEMAS = {
    **{feed.name: to_arrow_schema(feed.schema) for feed in ALL_FEEDS},
    "csv_files": pa.schema(
        dict(
            file_id=pa.int64(),
            feed=_TEXT,
            file_name=_TEXT,
            received_at=_INSTANT,
            content=_TEXT,
        )
    ),
    "model_run_history": pa.schema(
        dict(run_id=_TEXT, ts=_INSTANT, model_name=_TEXT, params_json=_TEXT)
        | dict(n_train=_INT, n_test=_INT, rmse=_DOUBLE, r2=_DOUBLE)
    ),
    "model_feature_importance": pa.schema(
        dict(run_id=_TEXT, feature=_TEXT, importance=_DOUBLE)
    ),
    "lookup_changes": pa.unify_schemas(
        [
            pa.schema(
                dict(
                    change_id=pa.int64(), received_at=_INSTANT, feed=_TEXT, action=_TEXT
                )
            ),
            *[
                to_arrow_schema(feed.schema)
                for feed in (TRANSACTIONS, OIL, STORES, HOLIDAYS)
            ],
        ]
    ),
}

_EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "n/a",
    "2023-02-30",
    "07.03.2023",
    "+2024-01-05",
    "2024",
    " 2024-1-7T23:30 ",
    "2023-01-10",
]
_EDGE_CASE_FAMILIES = [
    None,
    "",
    "tea",
    " TEA",
    "CAFE\u0301",
    "CAF\u00c9",
    'A "B", C\\',
    "it's `x`.y",
    "\U0001f375",
    "\uff21",
]
_EDGE_CASE_SALES = [None, nan, inf, -inf, 0.0, -0.5, -1.0, -14.0]
_LARGE_STORE_NBR = 2**40


def day(number: int) -> date:
    """Return the date `number` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=number)


def delivery(file_id: int, *lines: str, feed: Feed = SALES, hour: int = 0) -> tuple:
    """Build a `csv_files` row for a file containing the given lines."""
    return (
        file_id,
        feed.name,
        f"{feed.name}_{file_id}.csv",
        NOON + timedelta(hours=hour),
        "\n".join(lines),
    )


def change(
    change_id: int, feed: Feed, action: str = "upsert", hour: int = 0, **values: object
) -> tuple:
    """Build a `lookup_changes` row. Omitted columns are null."""
    metadata = change_id, NOON + timedelta(hours=hour), feed.name, action
    return *metadata, *map(
        values.get, _SCHEMAS["lookup_changes"].names[len(metadata) :]
    )


def _maybe_edge_case(rng: random.Random, default: object, edge_cases: list) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _sales(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_edge_case(rng, sale_id, [None, 7]),
            _maybe_edge_case(rng, str(day(rng.randrange(-30, 75))), _EDGE_CASE_DATES),
            _maybe_edge_case(
                rng, rng.choice([1, 1, 2, 3]), [None, 4, 5, 9, _LARGE_STORE_NBR]
            ),
            _maybe_edge_case(rng, rng.choice(["TEA", "SOAP"]), _EDGE_CASE_FAMILIES),
            _maybe_edge_case(rng, rng.randrange(200) / 4, _EDGE_CASE_SALES),
            rng.choice([None, -1, 0, 0, 0, 1, 5]),
        )
        for sale_id in range(700)
    ]
    return [
        *rows,
        *rows[:30],
        *[(8, "2024-01-02", 1, "TEA", 2.0, 1)] * 60,
        *[(None,) * 6] * 2,
    ]


def _transactions(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_edge_case(rng, str(day(rng.randrange(-30, 80))), _EDGE_CASE_DATES),
            _maybe_edge_case(rng, rng.choice([1, 2, 3]), [None, 6, _LARGE_STORE_NBR]),
            _maybe_edge_case(rng, rng.randrange(1500), [None, 0, -3]),
        )
        for _ in range(300)
    ]
    return [
        *rows,
        *rows[:10],
        ("2024-01-03", 4, None),
        ("2024-01-06", 4, None),
        (None, None, None),
    ]


def _oil(rng: random.Random) -> list[tuple]:
    prices = [None, None, None, 60.5, 64.0, 71.25, 80.0]
    rows = [
        (
            str(day(rng.randrange(-20, 70))),
            _maybe_edge_case(rng, rng.choice(prices), [nan, inf]),
        )
        for _ in range(90)
    ]
    return [
        *rows,
        (None, None),
        ("n/a", None),
        (str(day(-25)), None),
        (str(day(-25)), None),
        (str(day(72)), None),
    ]


def _holidays(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _maybe_edge_case(rng, str(day(rng.randrange(-10, 30))), _EDGE_CASE_DATES),
            rng.choice(["Holiday", "Event", "None", "", None]),
            _maybe_edge_case(
                rng,
                rng.choice(["National", "Regional", "Local"]),
                ["national", "Local ", None],
            ),
            rng.choice(["North", "South", "Ash", "Elm", "", None]),
            rng.choice([' a "feast", \\" and more ', "#1", "x" * 5000, "", None]),
            rng.choice(["True", "TRUE", " True", "False", None]),
        )
        for _ in range(70)
    ]
    return [*rows, *rows[:5]]


_STORES = [
    (1, "Ash", "North", "W", 10),
    (2, "Ash", "South", "A", 2),
    (2, "Elm", "North", "B", 1),
    (3, "North", None, None, None),
    (4, "", "", "", 2),
    (5, " Elm ", "South", "C", 3),
    (5, " Elm ", "South", "C", 3),
    (5, None, "South", "C", 3),
    (_LARGE_STORE_NBR, "Unknown", "North", "A", 17),
    (None, "Ash", "North", "A", 1),
    (None, None, None, None, None),
]

_DELIVERIES = [
    delivery(
        1,
        SALES_HEADER,
        "1,2024-03-20,1,TEA,3.5,1",
        "",
        "   ",
        '2,2024-3-21,2,"A ""B"", C",1e2,True',
        "",
    ),
    delivery(
        2,
        f"\ufeff{SALES_HEADER}\r",
        "1,2024-03-22,1,TEA,4,\r",
        "1,2024-03-23,,,5,1.0\r",
        "7,2024-1-2,1,TEA,1,0",
    ),
    delivery(
        3,
        "",
        '"ID","Date",store_nbr,family,sales,onpromotion',
        '"900","2024-03-20","1","","-.5","0.0"',
        hour=-1,
    ),
    delivery(
        4,
        SALES_HEADER,
        "3,n/a,1,TEA,1,0",
        '4,2024-03-20,1,TEA,"12,5",0',
        "5,2024-03-20",
        ",,,,,",
        "x",
        hour=2,
    ),
    delivery(
        5,
        SALES_HEADER,
        "6,2024-03-20,#ERR,TEA,2,FALSE,extra",
        "+10, 2024-03-20 ,1, TEA ,2.,2147483648",
        hour=2,
    ),
    delivery(
        6, "date,id,store_nbr,family,sales,onpromotion", "2024-03-20,11,1,TEA,1,0"
    ),
    delivery(7, "12,2024-03-20,1,TEA,1,0", "13,2024-03-20,1,TEA,1,0"),
    delivery(8, SALES_HEADER),
    delivery(9),
    delivery(10, " ", ""),
    delivery(11, f"{SALES_HEADER},", "14,2024-03-20,1,TEA,1,0"),
    delivery(
        12,
        SALES_HEADER,
        SALES_HEADER,
        "#15,2024-03-20,1,C:\\,1,yes",
        "2,2024-03-25,2,SOAP,9,0",
        hour=-5,
    ),
    delivery(
        13,
        "date,store_nbr,transactions",
        "2024-03-20,1,5",
        "2024-13-01,1,x",
        "soon,1,5",
        feed=TRANSACTIONS,
    ),
    delivery(
        14,
        "store_nbr,city,state,type,cluster",
        '7,"Ash, Upper",North,A,3',
        "8,Elm,South,A,1.5",
        feed=STORES,
    ),
    delivery(15, "date,dcoilwtico", "2024-03-20,", ",", "2024-03-21,.", feed=OIL),
    delivery(
        16,
        "date,type,locale,locale_name,description,transferred",
        '2024,Eve,Local,Ash,",,",',
        feed=HOLIDAYS,
    ),
    delivery(17, "a,b", "1,2", feed=replace(SALES, name="Daily_Sales")),
]


def _runs(rng: random.Random) -> list[tuple]:
    valid_params = '{"n_estimators": 200, "max_depth": 16}'
    invalid_params = [
        '{"max_depth": null}',
        '{"max_depth": "8", "n_estimators": 2.5}',
        '{"a": {"max_depth": 3}}',
    ]
    return [
        (
            f"rf_{i}",
            _maybe_edge_case(
                rng,
                NOON - timedelta(hours=11 * rng.randrange(230), milliseconds=i),
                [None, NOON],
            ),
            _maybe_edge_case(rng, "RandomForestRegressor", ["Other", None]),
            rng.choice([valid_params, valid_params, None, "{", "[1]", *invalid_params]),
            _maybe_edge_case(rng, 800, [None]),
            200,
            _maybe_edge_case(rng, rng.uniform(10, 20), [None, nan, inf]),
            _maybe_edge_case(rng, rng.random(), [None]),
        )
        for i in range(120)
    ]


def _importances(rng: random.Random) -> list[tuple]:
    features = [
        None,
        "oil_price",
        "month",
        "month_7",
        "Month_8",
        "day_of_week_2",
        *[f"family_{n}" for n in range(60)],
    ]
    rows = [
        (
            rng.choice(["rf_0", "rf_0", "rf_0", "rf_1", "rf_2", "lost", None]),
            rng.choice([*features, "family_\U0001f375", "family_\uff21"]),
            _maybe_edge_case(rng, rng.randrange(8) / 64, [None, nan, inf]),
        )
        for _ in range(400)
    ]
    return [
        *rows,
        ("rf_3", "oil_price", 0.25),
        ("rf_3", "month_7", 0.75),
        ("rf_4", "oil_price", 0.5),
    ]


def _changes(rng: random.Random, tables: dict[str, list[tuple]]) -> list[tuple]:
    """Generate change records, each based on one row of its feed with some values sampled from other rows."""
    rows = []
    for change_id, feed in enumerate(
        [TRANSACTIONS] * 50 + [OIL] * 12 + [HOLIDAYS] * 30 + [STORES] * 3 + [SALES]
    ):
        base_row, columns = rng.choice(tables[feed.name][:40]), zip(
            *tables[feed.name], strict=True
        )
        values = [
            rng.choice([base, base, rng.choice(column)])
            for base, column in zip(base_row, columns, strict=True)
        ]
        action = _maybe_edge_case(
            rng, rng.choice(["upsert", "upsert", "delete"]), ["UPSERT", "merge"]
        )
        rows.append(
            change(
                change_id,
                feed,
                action,
                rng.randrange(2),
                **dict(zip(feed.columns, values, strict=True)),
            )
        )
    return rows


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic sample rows for every archive table."""
    rng = random.Random(1)
    tables = {
        "daily_sales": _sales(rng),
        "daily_transactions": _transactions(rng),
        "stores": list(_STORES),
        "oil_prices": _oil(rng),
        "holidays_events": _holidays(rng),
        "csv_files": list(_DELIVERIES),
        "model_run_history": _runs(rng),
        "model_feature_importance": _importances(rng),
    }
    return tables | {"lookup_changes": _changes(rng, tables)}


def write_archive(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as a Parquet archive. Omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv_file(path: Path, columns: list[str], rows: list[tuple]) -> str:
    """Write a single CSV file without using Spark."""
    non_finite = {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                columns,
                *[
                    [non_finite.get(repr(value), value) for value in row]
                    for row in rows
                ],
            ]
        )
    return str(path)


def write_feeds(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the five CSV feeds for a daily run."""
    for feed in ALL_FEEDS:
        write_csv_file(
            output_dir / feed.file_name, feed.columns, tables.get(feed.name, [])
        )
    return str(output_dir)
