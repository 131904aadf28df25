"""Generate small landing tables of edge cases. All names, addresses and corrupt text are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.schemas import ORDER_COLUMNS, SOURCE_COLUMNS

DAYS = [
    date(2026, 2, 26) + timedelta(days=offset)
    for offset in (0, 1, 2, 4, 5, 9, 10, 11, 12, 16, 17, 19, 20)
]
DAYS_WITH_JUNK = DAYS[1::6]
DAYS_WITH_NULL_PRODUCTS = DAYS[3::6]

NULL_VALUES = [None, "", "NA", "null", "#N/A N/A", "<NA>"]
CUSTOMER_IDS = [f"C{number}" for number in range(24)] + [
    "c1",
    "007",
    " C2",
    "Ç3",
    "😀",
    "Ａ",
]
PRODUCT_IDS = [f"P{number}" for number in range(16)] + [" P1", "p2"]
NAMES = [
    "Ana Lind",
    "ana lind ",
    "Ana Linde",
    "Anna Lind",
    "Ana Lénd",
    "Aa Lind",
    "A",
    "B",
    "AB",
    "😀b",
    "ERASED",
    " ",
    'Bo "B" Ek, jr',
    "two\nlines",
    "cr\rlf\r\nend",
    "back\\slash\\",
    '\\"',
    '""',
    "#hash",
    "x" * 700,
    "x" * 699 + "y",
]
CITIES = [
    "Oslo",
    "Oslo",
    "OSLO",
    " Oslo\u00a0",
    "Öre, Upper",
    "\t",
    "UNKNOWN",
    "unknown",
    " NA ",
]
EMAILS = [f"user{number}@shop.example" for number in range(60)] + [
    " USER1@SHOP.EXAMPLE\u3000",
    "É@shop.example",
    " ",
]
CATEGORIES = ["Tools"] * 8 + ["Bed, Bath", "Bed, Bath", "tools", "Tools "]
QUANTITIES = ["1.0"] * 12 + [
    "2",
    "2.0",
    " 2\u2003",
    "+3",
    "1e1",
    "1.5",
    "4.",
    "-1.0",
    "-2",
    "-1",
]
INVALID_QUANTITIES = [
    "0",
    ".5",
    "0.9999",
    "two",
    "1d",
    "inf",
    "Infinity",
    "1e999",
    "0x10",
    "٣",
    "1,5",
    " ",
    "1 2",
]
PRICES = ["10.0", "10.25", "9.99", "10.5", "11", " 10.1 ", "1e1"] * 3 + [
    "0",
    "-4.5",
    "1999.99",
    "0.000001",
]
INVALID_PRICES = ["free", "$1", "1.2.3", "1f", " NA", "-"]
INVALID_TIMESTAMPS = [
    "2026-02-30",
    "2026",
    "2026-3-1",
    "2026-03-01 24:00",
    "2026-03-01 10:00:60",
    "2026-03-01 10",
    "soon",
    "2026-03-01T10:00:00Z",
    "2026-03-01 10:00:00.1234567",
    "0000-01-01",
    "2026-03-01  10:00",
]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01",
    "1969-12-31 23:59:59.5",
    "2026-03-08 02:30",
    "2026-03-08 01:59:30",
    "2026-03-08 03:00:10",
]
STATUSES = (
    ["COMPLETED"] * 12
    + ["CANCELLED"] * 3
    + ["completed", "COMPLETED ", "REFUNDED", "UNKNOWN"]
)

CSV_HEADERS = [
    ",".join(ORDER_COLUMNS),
    "status,order_id,quantity,channel",
    'order_id,"gift_note",order_id,,Channel,file_name,a.b `c`',
    'order_id,"unclosed,status',
    ",,",
]
CSV_LINES = [
    "",
    "  ",
    "\u3000",
    "a",
    "a,b,c",
    "a,b,c,d",
    "a,b,c,",
    ",,,,,,",
    "a,b,c,d,e,f,g",
    "a,b,c,d,e,f,g,",
    "NA, b ,é,\\",
    '"a,1","b""2",""',
    '"a"x,b',
    'a,"open',
    'a"b,c"',
    '"""",""""""',
    ' "a,b"',
    'a,"b\\",c',
    '"' + 'x""' * 4000 + '",b',
]
FILE_NAMES = ["orders-0.csv", "_hidden.csv", "a b/ü=%+.csv", ""]
RULE_SETS = [
    (
        "standard",
        ["order_id", "customer_id"],
        ["COMPLETED", "CANCELLED"],
        1.0,
        ["customer_id"],
        ["product_id"],
    ),
    ("open", [], [], -5.0, [], ["no_such_column"]),
    (
        "odd",
        ["status", "order_ts", "other"],
        ["completed", "NA", "UNKNOWN"],
        0.5,
        ["email", "x"],
        ["unit_price"],
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all tables, with their rows in random order."""
    rng = random.Random(seed)
    rows_by_table = {
        "landing_orders": _generate_orders(rng),
        "landing_customers": _snapshots(
            rng,
            CUSTOMER_IDS,
            [NAMES, EMAILS, CITIES, _generate_signup_dates()],
            DAYS[:5] + DAYS[6:],
        ),
        "landing_products": _snapshots(
            rng,
            PRODUCT_IDS,
            [NAMES, CATEGORIES, PRICES + INVALID_PRICES],
            DAYS[:4] + DAYS[5:],
        ),
        "order_file_lines": _generate_file_lines(rng),
    }
    numbered = {
        name: [(7 * index - 50, *row) for index, row in enumerate(rows)]
        for name, rows in rows_by_table.items()
    }
    for rows in numbered.values():
        rng.shuffle(rows)
    return write_tables(
        output_dir, numbered | {"rule_sets": RULE_SETS, "events": _generate_events(rng)}
    )


def write_empty_tables(output_dir: Path) -> str:
    """Write all tables without rows."""
    return write_tables(output_dir, {})


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as Parquet. Tables missing from `rows_by_table` are written empty."""
    string_type = pa.string()
    string_list_type = pa.list_(pa.string())
    schemas = {
        f"landing_{table}": {"row_seq": pa.int64(), "batch_date": pa.date32()}
        | dict.fromkeys(columns, string_type)
        for table, columns in SOURCE_COLUMNS.items()
    }
    schemas["order_file_lines"] = dict(
        line_seq=pa.int64(),
        batch_date=pa.date32(),
        file_name=string_type,
        line_text=string_type,
    )
    schemas["rule_sets"] = dict(
        rule_set=string_type,
        drop_null_columns=string_list_type,
        valid_status_values=string_list_type,
        min_quantity=pa.float64(),
        customer_dedupe_on=string_list_type,
        product_dedupe_on=string_list_type,
    )
    schemas["events"] = dict(
        event_id=pa.int64(),
        ts=pa.timestamp("us"),
        user_id=pa.int64(),
        event_type=string_type,
        value=pa.float64(),
        props=string_type,
    )
    for name, fields in schemas.items():
        rows = [
            dict(zip(fields, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _choose_value(
    rng: random.Random, common_values: list, rare_values: list, chance: float = 0.06
):
    return rng.choice(
        rare_values if rare_values and rng.random() < chance else common_values
    )


def _generate_signup_dates() -> list[str]:
    return [str(day) for day in DAYS] + [
        "2025-01-01",
        "01/03/2026",
        "2026-02-30",
        " 2026-03-02",
        "2026-3-2",
    ]


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for day in DAYS:
        has_invalid_values = day in DAYS_WITH_JUNK
        for _ in range(45):
            customer_id = _choose_value(
                rng, CUSTOMER_IDS + ["C0"] * 15, [*NULL_VALUES, "unlisted"]
            )
            order_ts = datetime.combine(
                day - timedelta(days=rng.choice([0] * 6 + [-1, 1, 3, 4, 33])), time(23)
            )
            order_ts += timedelta(
                seconds=rng.choice([0, 30, 60, 120.25, 1800, 1860, 3660, 5461])
            )
            raw_ts = _choose_value(
                rng,
                [str(order_ts), f" {order_ts.isoformat()}\t"],
                NULL_VALUES + EDGE_CASE_TIMESTAMPS,
            )
            for _ in range(rng.choice([1, 1, 2, 3, 9])):
                new_id = f"O{len(rows)}"
                resent_id = f"O{rng.randrange(max(len(rows) - 250, 0), len(rows) + 1)}"
                rows.append(
                    (
                        day,
                        _choose_value(
                            rng, [new_id] * 4 + [resent_id], [*NULL_VALUES, "O0"]
                        ),
                        customer_id,
                        _choose_value(
                            rng,
                            PRODUCT_IDS + PRODUCT_IDS[:4] * 6,
                            NULL_VALUES if day in DAYS_WITH_NULL_PRODUCTS else ["gone"],
                        ),
                        _choose_value(
                            rng, QUANTITIES, NULL_VALUES + INVALID_QUANTITIES
                        ),
                        _choose_value(
                            rng,
                            PRICES,
                            NULL_VALUES + INVALID_PRICES * has_invalid_values,
                        ),
                        _choose_value(
                            rng,
                            [raw_ts],
                            INVALID_TIMESTAMPS * has_invalid_values,
                            chance=0.2,
                        ),
                        _choose_value(rng, STATUSES, NULL_VALUES),
                    )
                )
    return rows


def _snapshots(
    rng: random.Random,
    ids: list[str],
    attribute_choices: list[list[str]],
    days: list[date],
) -> list[tuple]:
    attributes_by_key = {
        key: [_choose_value(rng, values, NULL_VALUES) for values in attribute_choices]
        for key in [*ids, *NULL_VALUES[:3]]
    }
    active_days = {
        key: days[rng.choice([0, 0, 0, 3, 7]) : rng.choice([8, 99, 99, 99])]
        for key in attributes_by_key
    }
    rows = []
    for day in days:
        for key, attributes in attributes_by_key.items():
            for _ in range(rng.choice([0] + [1] * 6 + [2]) * (day in active_days[key])):
                if rng.random() < 0.25:
                    changed_index = rng.randrange(len(attribute_choices))
                    attributes[changed_index] = _choose_value(
                        rng, attribute_choices[changed_index], NULL_VALUES
                    )
                rows.append((day, key, *attributes))
    return rows


def _generate_events(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime.combine(day, time(hour, 30, 0, 7)) for day in DAYS for hour in (2, 23)
    ]
    return [
        (
            rng.choice([*range(12), 2**63 - 1]),
            _choose_value(rng, timestamps, [None]),
            _choose_value(rng, [1, -2], [None]),
            _choose_value(
                rng, ["click", " View\t", "ÉCHEC", " "], NULL_VALUES, chance=0.2
            ),
            _choose_value(
                rng,
                [0.1, 1e-7, 1e300, None, math.nan, -math.inf],
                [0.0, -1.0],
                chance=0.04,
            ),
            _choose_value(rng, NAMES, NULL_VALUES),
        )
        for _ in range(300)
    ]


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (DAYS[-1], "header-only.csv", "coupon_code,order_id"),
        (DAYS[-2], "blank.csv", " "),
    ]
    for day in DAYS[:7]:
        for file_name in rng.sample(FILE_NAMES, rng.choice([1, 2])):
            lines = (
                [""] * rng.randrange(2)
                + [rng.choice(CSV_HEADERS)]
                + rng.choices(CSV_LINES, k=15)
            )
            rows += [(day, file_name, line) for line in lines]
    return rows
