"""Builders for small input tables. All merchants, names and malformed lines are synthetic test data."""

import datetime as dt
import random
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_TIMESTAMP_TYPE = pa.timestamp("us")
_DIMENSION_FIELDS = {
    "merchant_id": pa.string(),
    "city_id": pa.int32(),
    "state_id": pa.int32(),
    "category": pa.string(),
}
TABLE_SCHEMAS = {
    "purchases": {
        **_DIMENSION_FIELDS,
        "purchase_amount": pa.decimal128(18, 2),
        "purchase_date": _TIMESTAMP_TYPE,
        "installments": pa.int32(),
        "received_at": _TIMESTAMP_TYPE,
    },
    "merchants": {"merchant_id": pa.string(), "merchant_name": pa.string()},
    "merchant_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
    },
    "purchase_feed": {
        "record_id": pa.int64(),
        "batch_no": pa.int32(),
        **_DIMENSION_FIELDS,
        "purchase_amount": pa.string(),
        "purchase_date": pa.string(),
        "installments": pa.int32(),
    },
    "merchant_updates": {
        "update_id": pa.int64(),
        "merchant_id": pa.string(),
        "merchant_name": pa.string(),
        "removed": pa.bool_(),
        "changed_at": _TIMESTAMP_TYPE,
    },
}
_SPARK_TYPES = {
    pa.string(): "string",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.bool_(): "boolean",
    pa.decimal128(18, 2): "decimal(18,2)",
    _TIMESTAMP_TYPE: "timestamp_ntz",
}


def to_datetime(time: str | dt.datetime | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(time) if isinstance(time, str) else time


def purchase(
    merchant="m1",
    amount=10,
    time="2024-01-15 12:00",
    *,
    city=1,
    state=1,
    category="A",
    installments=1,
    received=None,
) -> tuple:
    """Build a ``purchases`` row. ``received`` defaults to the purchase time."""
    decimal_amount = (
        None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    )
    return (
        merchant,
        city,
        state,
        category,
        decimal_amount,
        to_datetime(time),
        installments,
        to_datetime(received or time or "2024-01-15"),
    )


def make_feed_row(
    record_id: int, batch_no: int, amount="10", time="2025-03-01", category="A"
) -> tuple:
    return record_id, batch_no, "m1", 1, 1, category, amount, time, 1


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(_to_arrow_table(to_arrow_schema(schema), rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(
        spark,
        ", ".join(
            f"{column} {_SPARK_TYPES[dtype]}"
            for column, dtype in TABLE_SCHEMAS[name].items()
        ),
        rows,
    )


def write_rows(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(pa.schema(TABLE_SCHEMAS[name]), rows), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write a dataset with nulls, ties, duplicates, and edge-case strings and timestamps.

    The data is skewed: one merchant accounts for a third of the rows.
    """
    choose = random.Random(seed).choice
    ids = [
        None,
        "",
        " ",
        "M1",
        "m1 ",
        "é",
        "～",
        "\U0001f600",
        *(f"m{n}" for n in range(18)),
        *["hot"] * 13,
    ]
    names = [None, "", "  ", "NULL", "Acme", "acme ", "m3"]
    names += ['a "b", c', "back\\slash\\", "two\nlines", "～", "\U0001f600"]
    categories = [None, "", "a", "B ", "Unknown category", *"AAAABBBC"]
    amounts = [
        None,
        0,
        "0.5",
        "1.5",
        "-0.4",
        "-100",
        "0.07",
        "1234.5",
        "-250000",
        "99999999.99",
        *[100, 200] * 6,
    ]
    times = [
        None,
        "2024-03-10 02:30",
        "2024-11-03 01:30",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-02-29 08:00",
        "2024-09-30 23:59:59",
        "2024-10-01",
        "2025-02-28 22:00",
        *(
            to_datetime("2023-01-01") + dt.timedelta(hours=613 * step)
            for step in range(30)
        ),
        *(
            to_datetime("2024-05-01") + dt.timedelta(hours=20 * step)
            for step in range(45)
        ),
    ]

    def random_purchase() -> tuple:
        time = to_datetime(choose(times))
        delay = dt.timedelta(minutes=choose([-60, 0, 0, 0, 5, 1440, 1441, 60_000]))
        allow_installments = time is None or time >= to_datetime("2024-02-01")
        return purchase(
            choose(ids),
            choose(amounts),
            time,
            city=choose([None, -1, 0, 1, 1, 1, 2, 3]),
            state=choose([None, -1, 1, 1, 2]),
            category=choose(categories),
            installments=choose(
                [None, -1, 0, 1, 1, 1] + [2, 3, 60, 61, 999] * allow_installments
            ),
            received=(time or to_datetime("2024-06-01")) + delay,
        )

    purchases = [random_purchase() for _ in range(1500)] + [
        purchase("unpriced", None, city=7, state=7, category="unpriced"),
        purchase("zero", 0, city=8, state=8, category="zero", installments=2),
        purchase("refunds", -5, city=9, state=9, category="refunds", installments=3),
        *[
            purchase("flat", "0.1", city=10, installments=count)
            for count in (1, 1, 1, 2, 2, 2)
        ],
        *[purchase("nowhere", city=None)] * 60,
    ]

    raw_amounts = [None, "1", " 12.5 ", "-0.01", "9" * 16]
    raw_amounts += ["", "1.234", "1.", ".5", "+1", "1e3", "1,5", "9" * 17, "1\n", "٣"]
    raw_dates = [
        None,
        "",
        "2025-03-01",
        " 2025-03-02T01:02:03 ",
        "2025-03-09 02:30:00",
        "2025-02-30",
        "2024-02-29",
    ]
    raw_dates += [
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-3-1",
        "2025-03-01 10:00",
        "0000-01-01",
    ]
    feed = [
        make_feed_row(
            record_id,
            batch_no,
            choose(raw_amounts),
            choose(raw_dates),
            choose(categories),
        )
        for record_id in [*range(-5, 120), 2**62]
        for batch_no in sorted({choose(range(1, 11)) for _ in range(3)})
    ]

    updates = [
        (
            n,
            choose(ids),
            choose(names),
            choose([True, False, False]),
            to_datetime(choose(times[1:])),
        )
        for n in range(150)
    ]
    alternate_header = 'SIZE,"Merchant_Name",MERCHANT_ID'
    files = {
        "a.csv": [
            "merchant_id,merchant_name,size,since,web,fax",
            'm1,"A, \\"B\\"",1,2020-01-01,TRUE,',
            "",
            "m2,NULL",
        ],
        "b.csv": [alternate_header, '3000000000,"",m3', alternate_header, '1,"cut,m4'],
        "c.csv": ["merchant_id,area", " m5 ,1e3", "m6,7,surplus", ",-2", 'hot,"8'],
        "d.csv": ["merchant_id,merchant_name,unused"],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    merchant_rows = [
        (choose(ids[:-18] + ["hot", "idle"]), choose(names)) for _ in range(35)
    ]
    return write_tables(
        folder,
        purchases=purchases + purchases[::40],
        merchants=[*merchant_rows, ("m17", None), ("M16 ", "Misspelled")],
        merchant_lines=[*lines, ("headless.csv", 2, "m7,Lost")],
        purchase_feed=feed + feed[::9],
        merchant_updates=updates + updates[::9],
    )


def _to_arrow_table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
