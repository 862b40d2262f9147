"""Builders for small test tables. All values, including the corrupt ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.functions.literals import create_dataframe
from tillbook.schemas import (
    COUNTERS,
    CSV_HEADERS,
    DASHBOARD_SLICES,
    RAW_FIELDS,
    RAW_SALES,
    SALES,
)
from tillbook.sources.datasets import TABLE_SCHEMAS

HEADER = ",".join(CSV_HEADERS)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CATEGORIES = [
    "Toys",
    "Toys",
    "Toys",
    "All",
    "",
    "None",
    '12" Vinyl',
    "Tools, Paint",
    "A\\B",
    "茶器",
]
_CATEGORIES += ["\N{FULLWIDTH TILDE}", "\N{TEDDY BEAR}", "Two\nLines"]
_GENDERS = ["Female", "Female", "Male", "All", ""]
_CUSTOMERS = ["WALK-IN"] * 12 + [
    "",
    " c1",
    "c1",
    *[f"C{number}" for number in range(20)],
]
_LOCAL_DATES = ["1/2/2025", "3.2.2025", "2025-1-2T3:04:05"]
_DIRTY_VALUES = {
    "transaction_id": [
        "007",
        " 12.0 ",
        "7.5",
        "void",
        "9223372036854775808",
        "-3",
        "1e3",
    ],
    "sale_date": ["2025-02-30", *_LOCAL_DATES, "2025", "2025-3-9 2:30:00"],
    "customer_id": [" ", "na"],
    "gender": [
        "\tfEMALE \n",
        "non-binary",
        " ",
        "\N{IDEOGRAPHIC SPACE}male\N{NO-BREAK SPACE}",
    ],
    "age": ["-1", "120", "120.5", "25.5", "17.9", "60", "25d", "inf", "-0"],
    "product_category": [
        "men's wear",
        "4k tv",
        "ИГРУШКИ",
        "café & BAKERY",
        "all",
        "  ",
    ],
    "quantity": ["0", "1000", "1001", ".5", "2.", "1e1", "1,000", "NAN"],
    "price_per_unit": ["0", "100000", "-0.01", "$4.99", "Infinity", "+2.50"],
    "total_amount": ["oops", "-INF", "0", "19.99", "20.004"],
}


def record(**changes) -> dict:
    """Build a valid raw record, then apply ``changes`` as field overrides."""
    defaults = ("1", "2025-01-02", "C1", "Male", "30", "Toys", "2", "10", "20")
    return (
        dict(zip(RAW_FIELDS, defaults, strict=True), received_on=date(2025, 2, 1))
        | changes
    )


def create_feed_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a raw sales DataFrame, assigning ``src_seq`` in argument order."""
    rows = [{"src_seq": seq, **values} for seq, values in enumerate(records, start=1)]
    return create_dataframe(spark, RAW_SALES, *rows)


def sale(transaction_id: int, when: datetime | str = "2024-01-02", **changes) -> dict:
    """Build a sales table row, applying ``changes`` as field overrides."""
    when = datetime.fromisoformat(when) if isinstance(when, str) else when
    values = {"quantity": 1.0, "price_per_unit": 10.0, "age": 30.0} | changes
    return {
        "transaction_id": transaction_id,
        "sale_ts": when,
        "customer_id": "C1",
        "gender": "Male",
        "product_category": "Toys",
        "total_amount": values["quantity"] * values["price_per_unit"],
        "age_group": "26-35",
        "sale_month": when.month,
        "sale_year": when.year,
    } | values


def create_sales_df(spark: SparkSession, *sales: dict) -> DataFrame:
    return create_dataframe(spark, SALES, *sales)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with shuffled rows, hot keys, ties, extreme IDs and edge-case labels."""
    rng = random.Random(seed)
    stored_sales = _generate_stored_sales(rng)
    tables = {
        "stored_sales": stored_sales,
        "raw_sales": _generate_raw_sales(rng, stored_sales),
        "csv_lines": _generate_csv_lines(rng),
        "load_checkpoint": [
            {"last_processed_date": day}
            for day in (None, date(2024, 1, 1), date(2024, 12, 30))
        ],
        "quality_log": _generate_quality_log(rng),
        "summary_history": _generate_summary_history(rng),
        "dashboard_slices": _slices(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_stored_sales(rng: random.Random) -> list[dict]:
    rows = []
    for transaction_id in [
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *rng.sample(range(1, 500), 300),
    ]:
        if rows and rng.random() < 0.2:
            gap = timedelta(seconds=rng.choice([0, 0.5, 59.9, 60, 60.5]))
            copied_fields = {name: rows[-1][name] for name in SALES.names[2:10]}
            rows.append(
                sale(transaction_id, rows[-1]["sale_ts"] + gap, **copied_fields)
            )
            continue
        day = rng.choice([rng.randrange(700), rng.randrange(420, 450), 434])
        offset = timedelta(
            days=day, seconds=rng.choice([0, 9_000, 86_399, rng.randrange(86_400)])
        )
        rows.append(
            sale(
                transaction_id,
                datetime(2023, 1, 1) + offset,
                customer_id=rng.choice(_CUSTOMERS),
                gender=rng.choice(_GENDERS),
                product_category=rng.choice(_CATEGORIES),
                age=rng.choice([0.0, 25.5, 30.0, 48.0, 120.0]),
                age_group=rng.choice(["<18", "26-35", "60+", "Unknown"]),
                quantity=rng.choice([0.0, 0.25, 1.0, 1.0, 3.0]),
                price_per_unit=rng.choice([0.0, 0.1, 2.5, 2.5, 4.02, 19.99]),
            )
        )
    return [*rows, sale(600, product_category="Free", price_per_unit=0.0, gender="X")]


def _generate_dirty_records(rng: random.Random, count: int) -> list[dict]:
    records = []
    for index in range(count):
        sale_ts = datetime(2024, 12, 27) + timedelta(
            days=index // 25 + rng.randrange(6)
        )
        new_record = record(
            transaction_id=str(
                rng.choice([0, rng.randrange(400, 900), rng.randrange(400, 900)])
            ),
            sale_date=sale_ts.strftime(rng.choice(["%Y-%m-%d", "%Y-%m-%d 10:00:00"])),
            customer_id=rng.choice(_CUSTOMERS),
            gender=rng.choice(["male", "Female"]),
            product_category=rng.choice(_CATEGORIES),
        )
        current = dict(
            rng.choice([new_record, new_record, *records[:1], *records[-1:]])
        )
        for field in rng.sample(RAW_FIELDS, rng.choice([0, 0, 1, 1, 2])):
            current[field] = rng.choice([*_DIRTY_VALUES[field], None, "N/A"])
        records.append(current)
    return [
        *records,
        *[record(**dict.fromkeys(RAW_FIELDS, empty)) for empty in (None, "", None)],
    ]


def _generate_raw_sales(rng: random.Random, stored_sales: list[dict]) -> list[dict]:
    redelivered = [
        record(
            **{f: str(row["sale_ts" if f == "sale_date" else f]) for f in RAW_FIELDS}
        )
        for row in stored_sales[:12]
    ]
    rows = []
    for index, values in enumerate([*redelivered, *_generate_dirty_records(rng, 500)]):
        # Batches overlap in src_seq order, and the earliest batch has no valid records.
        batch_index = min((index + rng.randrange(60)) // 190, 2)
        received_on = date(2025, 2, 2 + batch_index)
        rows.append(values | {"src_seq": 7 * index - 50, "received_on": received_on})
    return [*rows, record(src_seq=2**62, age="200")]


def _quote_csv_field(text: str) -> str:
    return (
        text
        if text.isalnum()
        else '"{}"'.format(text.replace('"', '""').replace("\n", " "))
    )


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_file(headers: list[str], count: int) -> list[str]:
        lines = [",".join(headers)]
        for values in _generate_dirty_records(rng, count):
            fields = [
                values.get(CSV_HEADERS.get(h), rng.choice(["", "NA", "x"]))
                for h in headers
            ]
            lines.append(",".join(_quote_csv_field(field or "") for field in fields))
        return lines

    columns = list(CSV_HEADERS)
    valid = "1,2025-01-02,C1,Male,30,Toys,2,10,20"
    files = {
        "plain.csv": [
            *generate_file(columns, 60),
            "",
            " \t",
            "5,2025-01-02",
            HEADER,
            BYTE_ORDER_MARK + valid,
        ],
        "b/shop 50%+é.csv": generate_file(
            rng.sample([*columns, "Note", "Till"], 11), 60
        ),
        "_marked.csv": [
            BYTE_ORDER_MARK + '"Transaction ID"' + HEADER[14:],
            valid,
            valid[:-2] + "\\",
        ],
        "2025": [
            BYTE_ORDER_MARK,
            "  ",
            HEADER + ",Age,",
            valid + ",99,",
            valid + ",98,x",
            valid,
        ],
        "late_mark.csv": ["", BYTE_ORDER_MARK + HEADER, valid],
        "blank.csv": ["", "\t"],
        "header_only.csv": [HEADER],
        "overlong.csv": [HEADER, valid, valid + ","],
        "misspelt.csv": [HEADER.replace("Date", "date").replace("Age", " Age"), valid],
        "unusable.csv": [HEADER, valid.replace("2025-01-02", "soon"), ",,,,,,,,"],
    }
    return [
        {"file_name": name, "line_no": 3 * index - 4, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _generate_quality_log(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in [*rng.sample(range(1, 60), 35), 60]:
        drop_counts = [rng.choice([0, 0, 5, 15]) for _ in range(4)]
        clean_count = rng.choice([0, 100 - sum(drop_counts)])
        counters = (
            sum(drop_counts) + clean_count,
            *drop_counts,
            clean_count,
            sum(drop_counts),
        )
        # The last run's timestamp equals the one the queries use for the next run.
        run_ts = datetime(2025, 4, 1, 8) + timedelta(days=(60 - run_id) % 3)
        rows.append(
            dict(
                zip(COUNTERS, counters, strict=True),
                run_id=run_id,
                run_timestamp=run_ts,
            )
        )
    return rows


def _generate_summary_history(rng: random.Random) -> list[dict]:
    metrics = ["daily_total_revenue"] * 4 + [
        "revenue_by_gender",
        "revenue_by_category",
        "other",
    ]
    return [
        {
            # Run 61 simulates an incomplete run, so it has no quality log entry.
            "run_id": rng.choice([3, 40, 59, 60, 61]),
            "summary_scope": rng.choice(["batch", "cumulative", "cumulative"]),
            "summary_date": date(2024, 1, rng.randint(1, 12)),
            "metric": rng.choice(metrics),
            "dimension": rng.choice(["all", "all", "all", "All"]),
            "metric_value": rng.choice([10.0, 10.0, 10.004, 10.01, 0.0]),
            "run_timestamp": datetime(2024, 2, rng.randint(1, 2)),
        }
        for _ in range(300)
    ]


def _slices() -> list[dict]:
    filters = [
        ("All", "All", 1, 12),
        ("Toys", "All", 3, 3),
        ("Toys", "Female", 0, 20),
        ("Toys", "Female", 0, 20),
        ("toys", "All", 1, 12),
        ("", "All", 1, 12),
        ("All", "", 2, 9),
        ("Free", "X", 1, 12),
        ("All", "All", 11, 2),
    ]
    return [
        dict(zip(DASHBOARD_SLICES.names, (n, *f), strict=True))
        for n, f in enumerate(filters)
    ]
