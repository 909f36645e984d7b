"""Streaming jobs that update the fact table and current stockout risk from daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.risk import with_stockout_risk
from shelfcast.operators.joins import filter_by_batch_keys
from shelfcast.operators.latest import latest_per_key
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.operators.reshape import union_by_name
from shelfcast.session import materialize
from shelfcast.sources.merge import merge_by_key
from shelfcast.sources.schemas import (
    DAILY_KEY,
    STORE_PRODUCT_KEY,
    RAW_EVALUATION,
    RAW_HISTORY,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.star.facts import build_fact_candidates
from shelfcast.star.tables import FACTS
from shelfcast.star.updates import merge_into_star
from shelfcast.streaming.feed import FileStreamSource

RECENT_FACTS = "recent_facts"
CURRENT_RISK = "current_stockout_risk"
RISK_CHANGES = "stockout_risk_changes"
RISK_WINDOW_ROWS = 7


def merge_reports(
    feed: FileStreamSource,
    warehouse: Warehouse,
    tables: tuple[str, ...] = (RAW_HISTORY, RAW_EVALUATION),
) -> DataFrame:
    """Merge incoming reports into the fact and dimension tables that downstream jobs read.

    Each table's index in ``tables`` is its delivery number, so reports from later tables take
    precedence.
    """
    streams = (
        feed.read(warehouse.spark, table).withColumn("delivery", F.lit(delivery_number))
        for delivery_number, table in enumerate(tables)
    )
    return feed.maintain(
        warehouse,
        FACTS,
        union_by_name(streams),
        lambda reports: merge_into_star(reports, warehouse),
    )


def track_stockout_risk(feed: FileStreamSource, warehouse: Warehouse) -> DataFrame:
    """Update the stockout risk per store-product pair and log each change with its previous value.

    Facts can be updated but never deleted, so a day that leaves a pair's seven-row window cannot
    re-enter it. Only the latest seven facts per pair are kept as state, and each batch recomputes
    only the pairs it contains.
    """

    def process_batch(reports: DataFrame) -> None:
        candidates = build_fact_candidates(reports, "record_id").select(
            *DAILY_KEY, "record_id", "sale_amount", "stockout_flag"
        )
        updates = materialize(_get_latest_facts(candidates))
        risks = _compute_stockout_risk(
            merge_by_key(
                warehouse, RECENT_FACTS, updates, _get_latest_facts, STORE_PRODUCT_KEY
            )
        )
        _log_risk_changes(risks, warehouse)
        warehouse.upsert(CURRENT_RISK, risks, STORE_PRODUCT_KEY)

    return feed.maintain(
        warehouse, CURRENT_RISK, feed.read(warehouse.spark, RAW_HISTORY), process_batch
    )


def _get_latest_facts(candidates: DataFrame) -> DataFrame:
    facts = latest_per_key(candidates, DAILY_KEY, "record_id")
    return top_n_per_group(
        facts, STORE_PRODUCT_KEY, [F.desc("dt")], RISK_WINDOW_ROWS
    ).drop("position")


def _compute_stockout_risk(recent_facts: DataFrame) -> DataFrame:
    rolling_stats = recent_facts.groupBy(*STORE_PRODUCT_KEY).agg(
        F.max("dt").alias("latest_dt"),
        F.count("*").cast("int").alias("window_rows"),
        (F.sum("sale_amount").cast("double") / F.count("*")).alias("rolling_7_mean"),
        F.count_if("stockout_flag").cast("int").alias("rolling_7_stockout_days"),
    )
    return with_stockout_risk(rolling_stats)


def _log_risk_changes(risks: DataFrame, warehouse: Warehouse) -> None:
    """Append changes keyed by the risk table's next version, so replays add no duplicates."""
    existing_df = filter_by_batch_keys(
        warehouse.read_or(CURRENT_RISK, lambda: risks.limit(0)),
        risks,
        STORE_PRODUCT_KEY,
    )
    previous_risks = existing_df.select(
        *STORE_PRODUCT_KEY, F.col("stockout_risk").alias("previous_risk")
    )
    next_version = warehouse.version(CURRENT_RISK) + 1
    changes = risks.join(previous_risks, list(STORE_PRODUCT_KEY), "left").filter(
        "NOT stockout_risk <=> previous_risk"
    )
    warehouse.append(
        RISK_CHANGES,
        changes.withColumn("edition", F.lit(next_version)),
        str(next_version),
    )
