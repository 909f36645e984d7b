"""Test data builders. Rows are valid by default, so tests override only the relevant fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from shelfcast.replenishment.recommendations import build_recommendation_table
from shelfcast.session import materialize
from shelfcast.sources.schemas import CATEGORY_HIERARCHY, SCHEMAS
from shelfcast.star.dimensions import Dimensions

DAY = date(2024, 6, 20)
NOON = datetime(2024, 6, 20, 12, tzinfo=timezone.utc)


def june(day: int) -> date:
    """Return the given day of June 2024. Out-of-range days roll over into other months."""
    return date(2024, 5, 31) + timedelta(day)


def minutes_past_noon(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_report(record_id: int, out_for: int = 0, **changes) -> dict:
    """Build a daily report with a stockout during the first ``out_for`` hours."""
    return {
        "record_id": record_id,
        **dict.fromkeys(("city_id", "store_id", "product_id", *CATEGORY_HIERARCHY), 0),
        "dt": DAY,
        "sale_amount": 1,
        "hours_sale": [0.0] * 23 + [1.0],
        "stock_hour6_22_cnt": min(max(out_for - 6, 0), 16),
        "hours_stock_status": [1] * out_for + [0] * (24 - out_for),
        "discount": 1,
        "holiday_flag": 0,
        "activity_flag": 0,
        "precpt": 0,
        "avg_temperature": 20,
        "avg_humidity": 60,
        "avg_wind_level": 1,
    } | changes


def make_inventory_form(submission_id: int, **changes) -> dict:
    defaults = {
        "dt": str(DAY),
        "sale_amount": "4",
        "stock_status": "In Stock",
        "discount": "0",
    }
    return _make_base_form(submission_id) | defaults | changes


def make_decision_form(submission_id: int, **changes) -> dict:
    defaults = {
        "recommended_qty": 10,
        "approved_qty": 10,
        "decision_status": "APPROVED",
    }
    return _make_base_form(submission_id) | defaults | changes


def make_alert_form(submission_id: int, **changes) -> dict:
    return (
        _make_base_form(submission_id)
        | {"alert_severity": "HIGH", "action_status": "OPEN"}
        | changes
    )


def question(question_id: int, text: str | None, **changes) -> dict:
    return {"question_id": question_id, "asked_at": NOON, "question": text} | changes


def make_source_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame with a source table's schema. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows))


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows])
    )


def make_dimensions(spark: SparkSession, size: int = 3) -> Dimensions:
    """Build dimensions with IDs from 0. Store n is in city 10 + n; product n is in group n."""
    ids = spark.range(size, numPartitions=1)
    return Dimensions(
        ids.selectExpr("id AS store_id", "id + 10 AS city_id"),
        ids.selectExpr(
            *(f"id AS {name}" for name in ("product_id", *CATEGORY_HIERARCHY))
        ),
    )


def make_predictions(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a prediction table from (store, product, day of June, actual, predicted, risk)."""
    return make_df(
        spark,
        "store_id bigint, product_id bigint, dt date, actual_sales decimal(12,4), "
        "predicted_sales decimal(12,4), stockout_risk string, risk_explanation string",
        [
            (store, product, june(day), *rest, "Because.")
            for store, product, day, *rest in rows
        ],
    )


def make_recommendations(spark: SparkSession) -> DataFrame:
    """Build five recommendations with quantities 21, 14, 35, 63 and 7. Store 2 has none."""
    rows = [
        (0, 0, 23, 1, 3, "HIGH"),
        (0, 0, 24, 1, 2, "HIGH"),
        (0, 1, 24, 1, 5, "MEDIUM"),
        (1, 1, 24, 1, 9, "LOW"),
        (1, 2, 24, 1, 1, "HIGH"),
    ]
    products = make_dimensions(spark).products
    return materialize(
        build_recommendation_table(make_predictions(spark, rows), products)
    )


def write_source_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Append one Parquet file to each of the source ``tables`` in ``folder``."""
    for table, rows in tables.items():
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(_to_arrow_table(SCHEMAS[table], rows), table_dir / file_name)
    return str(folder)


def _make_base_form(submission_id: int) -> dict:
    submitted_at = minutes_past_noon(submission_id)
    return {
        "submission_id": submission_id,
        "submitted_at": submitted_at,
        "store_id": 0,
        "product_id": 0,
    }


def _to_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    decimal_cols = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))
