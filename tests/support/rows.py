"""Builders for small synthetic test inputs."""

import json
import os
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.schemas import PRICE_COLUMNS

# Falls on a Monday.
BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def timestamp_at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def uid(number: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 104 | number))


def make_change_record(
    number: int, updated_hours: float, system_hours: float | None = None, **fields
) -> dict:
    """Build a raw change record. Update and system times are hour offsets from ``BASE_TIME``."""
    return {
        "id": uid(number),
        "item": f"item {number}",
        "price": "10.00",
        "currency": "EUR",
        "created_at": timestamp_at(-100).isoformat(),
        "updated_at": timestamp_at(updated_hours).isoformat(),
        "system_timestamp": timestamp_at(
            updated_hours if system_hours is None else system_hours
        ).isoformat(),
    } | fields


def stored_price(
    number: int, system_hours: float = 0, price: str = "10.00", **fields
) -> dict:
    timestamps = {
        "created_at": timestamp_at(-100),
        "updated_at": timestamp_at(system_hours),
        "system_timestamp": timestamp_at(system_hours),
    }
    return (
        make_change_record(number, system_hours)
        | timestamps
        | {"price": Decimal(price)}
        | fields
    )


def make_rates_df(spark: SparkSession, *rates: tuple[str, str, str]) -> DataFrame:
    return create_df(
        spark,
        schemas.RATES,
        [(base, target, Decimal(rate)) for base, target, rate in rates],
    )


def make_rate_response(
    number: int, base_currency: str, hours: float, rates, run: int = 1, status=200
) -> dict:
    """Build a rate response. ``rates`` is either a mapping of rates or the raw response body."""
    return {
        "response_id": number,
        "run_id": run,
        "base_currency": base_currency,
        "fetched_at": timestamp_at(hours),
        "status": status,
        "body": json.dumps({"rates": rates}) if isinstance(rates, Mapping) else rates,
    }


def make_currency_response(run: int, hours: float, entries) -> dict:
    body = json.dumps(entries) if isinstance(entries, Mapping) else entries
    return {
        "run_id": run,
        "fetched_at": timestamp_at(hours),
        "status": 200,
        "body": body,
    }


def make_change_feed_rows(files: Mapping[str, Sequence[dict]]) -> list[dict]:
    """Flatten change files into records with file names and sequential line IDs."""
    feed_rows = [
        row | {"file_name": name} for name, rows in files.items() for row in rows
    ]
    return [
        row | {"line_id": line_id} for line_id, row in enumerate(feed_rows, start=1)
    ]


def records(spark: SparkSession, files: Mapping[str, Sequence[dict]]) -> DataFrame:
    return create_df(spark, schemas.PRICE_CHANGES, make_change_feed_rows(files))


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_csv(
    path: Path,
    rows: Iterable[dict],
    header: Sequence[str] = PRICE_COLUMNS,
    ending: str = "\n",
) -> None:
    """Write a CSV change file, quoting only fields with a comma, line break or leading quote."""

    def format_field(field: str | None) -> str:
        needs_quotes = re.search('^"|[,\r\n]', field or "")
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field or ""

    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        header,
        *([format_field(row[name]) for name in PRICE_COLUMNS] for row in rows),
    ]
    path.write_bytes("".join(",".join(line) + ending for line in lines).encode())


def backdate_file(path: Path, days: int) -> None:
    new_mtime = path.stat().st_mtime - days * 86_400
    os.utime(path, (new_mtime, new_mtime))


def write_parquet(path: Path, schema: str, rows: Iterable) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _to_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
