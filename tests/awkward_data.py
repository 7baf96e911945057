"""Generates a small synthetic grocery dataset covering the edge cases that the jobs must handle.

All data is made up for the tests, and the corrupt values and files are intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry import schemas
from basketry.queries.baskets import FEATURED_PRODUCT
from basketry.sources.tables import BRONZE_TABLE_NAMES, SILVER_TABLE_NAMES

# 02:30 on this date falls in the daylight saving time gap in North American time zones.
START = datetime(2025, 3, 9, 2, 30, 0, 250)
BEST_SELLER = 1
UNLISTED = 5
GUEST = 7
HUGE_ORDER = 2**40
PRODUCT_COUNT = 640

EDGE_CASE_INTEGERS = (
    *(
        None,
        "",
        " ",
        " 7",
        "+7 ",
        "007",
        "-0",
        "-3",
        "0" * 30 + "5",
        "127",
        "128",
        "2147483648",
        str(2**63 - 1),
    ),
    *(
        str(2**63),
        "1.0",
        "1.",
        "1e1",
        "1,7",
        "x",
        "+",
        "7\t",
        "7 7",
        "1_0",
        "0x1F",
        "٣",
    ),
)
EDGE_CASE_GAPS = (
    None,
    "",
    " 7.5 ",
    "-1",
    ".5",
    "5.",
    "1e1",
    "+1E-1",
    "1e999",
    ".",
    "nan",
    "inf",
    "1d",
    "1f",
    "7,0",
    "\t7",
)
EDGE_CASE_NAMES = (
    None,
    "",
    "NA",
    " padded ",
    '12" pan, big',
    "back\\slash\\",
    "Äpfel 🍎" * 90,
    "twin",
    "twin",
    "Twin ",
)
EVAL_SETS = ("prior",) * 12 + ("Prior ", "PRIOR", " prior", "trial" * 12, None)


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables to ``output_dir``. If ``empty`` is set, write them with no rows."""
    rng = random.Random(11)
    silver_tables = _generate_silver_tables(rng)
    tables = {
        SILVER_TABLE_NAMES[name]: (schemas.SILVER_SCHEMAS[name], rows)
        for name, rows in silver_tables.items()
    }
    bronze_tables = {
        name: _to_bronze_rows(silver_tables[silver], silver, rng)
        for name, silver in schemas.BRONZE_TO_SILVER_TABLE.items()
    }
    tables |= {
        BRONZE_TABLE_NAMES[name]: (schemas.BRONZE_SCHEMAS[name], rows)
        for name, rows in bronze_tables.items()
    }
    tables["inbound_lines"] = schemas.FILE_LINES, _generate_file_lines(
        bronze_tables, rng
    )
    for name, (schema, rows) in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet",
            schema,
            [] if empty else rng.sample(rows, len(rows)),
        )
    return str(output_dir)


def write_parquet(path: Path, schema: StructType, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def _generate_silver_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_replace(value, *edge_cases):
        return rng.choice(edge_cases or (None,)) if rng.random() < 0.06 else value

    products = [(BEST_SELLER, FEATURED_PRODUCT.upper() + "  ", 1, 1, START)] + [
        (
            n,
            maybe_replace(f"product {n}", *EDGE_CASE_NAMES),
            maybe_replace(n % 7, None, 99),
            maybe_replace(n % 5),
            START,
        )
        for n in range(2, PRODUCT_COUNT)
        if n != UNLISTED
    ]
    order_headers, order_lines = [], []
    order_ids = iter(rng.sample(range(-50, 5000), 2000))
    for user_id, n_orders in [
        (GUEST, 150),
        (None, 6),
        *((100 + n, 1 + n % 12) for n in range(48)),
    ]:
        favourites = rng.sample(range(2, 26), 5)
        for order_number in range(1, n_orders + 1):
            order_id = next(order_ids)
            load_day = rng.randrange(60)
            eval_set = rng.choice(
                ("train", "TRAIN ", "test")
                if order_number == n_orders or order_number % 70 == 0
                else EVAL_SETS
            )
            for delay_days in (0, *maybe_replace((), (2,), (3, 9), (0.5, 20))):
                gap_days = maybe_replace(
                    (
                        None
                        if order_number == 1
                        else float(rng.choice((0, 3, 7, 7, 14, 30)))
                    ),
                    None,
                    -1.5,
                    7.25,
                )
                dow_and_hour = maybe_replace(rng.randrange(7), None, 7), maybe_replace(
                    rng.randrange(24), None, 24
                )
                header_user_id = (
                    maybe_replace(user_id, None, 100, 999) if delay_days else user_id
                )
                header = (
                    order_id,
                    header_user_id,
                    eval_set,
                    maybe_replace(order_number, None, 0, 2, 500),
                    *dow_and_hour,
                    gap_days,
                    day(load_day + delay_days),
                )
                order_headers += [header] * maybe_replace(1, 2)
            basket = rng.sample(favourites, 3) + [rng.randrange(PRODUCT_COUNT + 20)]
            basket += [BEST_SELLER] * (rng.random() < 0.7) + [2, 3, 4, 5] * (
                rng.random() < 0.15
            )
            for position, product_id in enumerate(
                [] if eval_set == "test" else maybe_replace(basket, [], [None]), 1
            ):
                keys = maybe_replace(
                    order_id, None, order_id, order_id + 10_000
                ), maybe_replace(product_id, None, product_id)
                values = maybe_replace(position, None, 0, 1), maybe_replace(
                    rng.randrange(2), None, 2
                )
                for delay_days in maybe_replace(
                    (0,), (0, 0), (0, 25), (-3,), (3,), (3.001,), (-8,)
                ):
                    order_lines.append(
                        (
                            *keys,
                            *values,
                            f"lines_{load_day}.csv",
                            day(load_day + delay_days),
                        )
                    )
    for i in range(2):
        order_headers.append((HUGE_ORDER + i, GUEST, "prior", 40, 3, 9, 1.0, day(5)))
        product_ids = range(i, PRODUCT_COUNT, 1 + i)
        order_lines += [
            (
                HUGE_ORDER + i,
                product_id,
                product_id,
                0,
                "bulk.csv",
                day(product_id % 50),
            )
            for product_id in product_ids
        ] * 2
    aisles = ("fruit", "Fruit ", None, "long " * 25 + "a", "long " * 25 + "b", "")
    return {
        "aisles": [(n, name, START) for n, name in enumerate(aisles)],
        "departments": [
            (n, name, START)
            for n, name in enumerate(("fresh", None, "Unknown", "🥛" * 120))
        ],
        "products": products,
        "orders": order_headers,
        "order_products": order_lines,
    }


def _to_bronze_rows(rows: list[tuple], table: str, rng: random.Random) -> list[tuple]:
    """Sample half the rows and export each twice as strings, replacing about 5% of the values with edge cases."""
    fields = [
        field
        for field in schemas.SILVER_SCHEMAS[table]
        if field.name not in schemas.LINEAGE_COLUMNS
    ]
    edge_cases_by_type = {"string": EDGE_CASE_NAMES, "double": EDGE_CASE_GAPS}

    def to_raw_string(value, data_type: str) -> str | None:
        if rng.random() < 0.05:
            return rng.choice(edge_cases_by_type.get(data_type, EDGE_CASE_INTEGERS))
        return None if value is None else str(value)

    bronze_rows = []
    for row in rng.sample(rows, len(rows) // 2) * 2:
        load_day = rng.randrange(4)
        values = (
            to_raw_string(value, field.dataType.simpleString())
            for value, field in zip(row, fields, strict=False)
        )
        bronze_rows.append(
            (*values, f"{'x' * 150 * load_day}{table}_{load_day}.csv", day(load_day))
        )
    return bronze_rows


def _generate_file_lines(
    text: dict[str, list[tuple]], rng: random.Random
) -> list[tuple]:
    def to_csv_field(value: str | None) -> str:
        if value is None:
            return rng.choice(("", "NULL", '"n/a"'))
        return (
            '"' + value.replace('"', '""') + '"'
            if "," in value or rng.random() < 0.1
            else value
        )

    files = []
    for table, rows in text.items():
        columns = schemas.data_columns(schemas.BRONZE_SCHEMAS[table])
        records = [
            [to_csv_field(value) for value in row[: len(columns)]] for row in rows
        ]
        first_file = [
            "﻿" + ",".join(columns),
            *(",".join(record) for record in records[::2]),
            "9",
            ",".join(columns),
        ]
        second_file = [
            None,
            "  ",
            ",".join(columns[::-1]),
            *(",".join(record[::-1]) for record in records[1::2]),
            "",
        ]
        files += [(f"{table}.csv", 1, first_file), (f"{table}.csv", 2, second_file)]
    long_field = to_csv_field('b",' * 9000)
    files += [
        ("products.csv", 0, ["product_id,colour", '1,"unclosed', "2,red,extra"]),
        (
            "products.csv",
            3,
            [
                "product_id,product_name,colour",
                '1,5" a""b,red',
                '2, "a",',
                f'3,"""",{long_field}',
            ],
        ),
        (
            "products.csv",
            4,
            ["product_name,product_id,product_name", "first,1,second", "\t"],
        ),
        ("orders.csv", 3, ["order_id", "1", "2,", "3,,"]),
        ("orders.csv", 4, ['"order_id"x', "1,2,3", '"4" ']),
        ("orders.csv", 5, ["order_id"]),
        ("aisles.csv", 0, [None]),
        ("aisles.csv", 3, ["aisle_id", "1", "2"]),
        ("aisles.csv", 3.000001, ["aisle_id", "1", "2"]),
        ("aisles.csv", 4, ["aisle_id", "2", "1"]),
        ("aisles.csv", 5, ["aisle_id", "2", "1"]),
        ("Aisles.csv", 5, ["aisle_id", "2", "1"]),
        (
            "_odd: [näme]*%20.csv",
            1,
            ["ID,id,,a.b,`,_source_file_name,NA", "1,2,3,4.5,x,y"],
        ),
        (".csv", 1, ["order_id", "1"]),
        ("orders.CSV", 1, ["order_id", "1"]),
        ("notes.txt", 1, [None, '"']),
        ("notes.txt", 2, ["", '"']),
    ]
    return [
        (name, day(load_day), 3 * i - 4, line)
        for name, load_day, lines in files
        for i, line in enumerate(lines)
    ]
