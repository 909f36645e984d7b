"""Validate raw reports against the star schema grain, and the evaluation week against the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import first_match
from shelfcast.operators.checks import PASS, any_null
from shelfcast.operators.joins import flag_existing_keys
from shelfcast.operators.reshape import cross_join_summaries, explode_records
from shelfcast.session import run_in_parallel, materialize
from shelfcast.sources.schemas import DAILY_KEY, CATEGORY_HIERARCHY, STORE_PRODUCT_KEY

# Attributes that should be functionally dependent on each entity's ID.
ATTRIBUTES = {"store": ("city_id",), "product": CATEGORY_HIERARCHY}
_DEPENDENT_COLUMNS = ("city_id", *CATEGORY_HIERARCHY)


def build_grain_report(reports: DataFrame) -> DataFrame:
    """Summarise duplicate keys, store city and product hierarchy conflicts, and coverage in one row.

    The reports are scanned once and aggregated by daily key, then by store-product pair. All
    metrics are derived from that aggregate.
    """
    row_count = F.col("copies")
    daily_df = _aggregate_min_max(
        _with_min_max_columns(reports, _DEPENDENT_COLUMNS),
        DAILY_KEY,
        _DEPENDENT_COLUMNS,
        copies=F.count("*"),
    )
    pairs_df = materialize(
        _aggregate_min_max(
            daily_df.withColumn("keyed", ~any_null(DAILY_KEY)),
            [*STORE_PRODUCT_KEY, "keyed"],
            _DEPENDENT_COLUMNS,
            copies=F.sum(row_count),
            dates=F.count("*"),
            repeated_keys=F.count_if(row_count > 1),
            repeated_rows=F.sum(F.when(row_count > 1, row_count)),
        )
    )
    valid_pairs_df = pairs_df.filter("keyed")
    summary_df = cross_join_summaries(
        pairs_df.agg(
            F.zeroifnull(F.sum(row_count)).alias("total_rows"),
            F.zeroifnull(F.sum(F.when(~F.col("keyed"), row_count))).alias(
                "null_key_rows"
            ),
        ),
        valid_pairs_df.agg(
            F.zeroifnull(F.sum("dates")).alias("distinct_keys"),
            F.zeroifnull(F.sum("repeated_keys")).alias("duplicate_key_groups"),
            F.zeroifnull(F.sum("repeated_rows")).alias("duplicate_key_rows"),
        ),
        _count_conflicts(valid_pairs_df, "store", "multi_city_stores"),
        _count_conflicts(valid_pairs_df, "product", "inconsistent_products"),
        _summarise_coverage(valid_pairs_df).toDF(
            "pairs", "min_dates", "max_dates", "avg_dates"
        ),
    )
    violation_count = F.expr(
        "duplicate_key_groups + multi_city_stores + inconsistent_products"
    )
    return summary_df.withColumn(
        "status", first_match({PASS: violation_count == 0}, "WARNING")
    )


def conflicts(reports: DataFrame) -> DataFrame:
    """Return each store or product attribute that has conflicting values, along with those values."""
    attribute_values_df = reports.select(
        explode_records(
            {
                "entity": entity,
                "entity_id": F.col(f"{entity}_id"),
                "attribute": attribute,
                "value": F.col(attribute),
            }
            for entity, attributes in ATTRIBUTES.items()
            for attribute in attributes
        )
    )
    return (
        attribute_values_df.dropna()
        .distinct()
        .groupBy("entity", "entity_id", "attribute")
        .agg(
            F.count("*").alias("value_count"),
            F.array_sort(F.collect_list("value")).alias("seen_values"),
        )
        .filter("value_count > 1")
    )


def check_evaluation_consistency(
    history_df: DataFrame, evaluation_df: DataFrame
) -> DataFrame:
    """Return a one-row comparison of the evaluation week with the history.

    Covers the week's size, date range and coverage, IDs missing from the history, and whether it
    starts after the history ends. Each table is scanned once and aggregated by store-product pair.
    The set of dates collected per pair is bounded by the number of calendar days.
    """
    agg_exprs = {"copies": F.count("*"), "days": F.collect_set("dt")}
    eval_pairs_df, history_pairs_df = run_in_parallel(
        history_df.sparkSession,
        lambda: materialize(
            _aggregate_min_max(
                _with_min_max_columns(evaluation_df, CATEGORY_HIERARCHY),
                STORE_PRODUCT_KEY,
                CATEGORY_HIERARCHY,
                **agg_exprs,
            )
        ),
        lambda: materialize(
            history_df.groupBy(*STORE_PRODUCT_KEY).agg(F.max("dt").alias("dt"))
        ),
    )

    def count_ids(key: str, output_col: str) -> DataFrame:
        ids_df = flag_existing_keys(
            eval_pairs_df.select(key).dropna().distinct(),
            history_pairs_df,
            key,
            "known",
        )
        unseen_count = F.count_if(~F.col("known")).alias(f"{output_col}_not_in_train")
        return ids_df.agg(F.count("*").alias(output_col), unseen_count)

    dates_df = eval_pairs_df.select(F.explode("days").alias("dt")).distinct()
    coverage_df = eval_pairs_df.withColumn(
        "dates", F.size("days").cast("bigint")
    ).filter("dates > 0")
    id_counts_df = cross_join_summaries(
        count_ids("store_id", "stores"), count_ids("product_id", "products")
    )
    return cross_join_summaries(
        eval_pairs_df.agg(F.zeroifnull(F.sum("copies")).alias("eval_rows")),
        dates_df.agg(
            F.min("dt").alias("min_date"),
            F.max("dt").alias("max_date"),
            F.count("*").alias("unique_dates"),
        ),
        id_counts_df.select(
            "stores", "products", "stores_not_in_train", "products_not_in_train"
        ),
        _summarise_coverage(coverage_df.dropna(subset=STORE_PRODUCT_KEY)),
        _count_conflicts(eval_pairs_df, "product", "inconsistent_products"),
        history_pairs_df.agg(F.max("dt").alias("train_max_date")),
    ).withColumn("eval_after_train", F.col("min_date") > F.col("train_max_date"))


def _with_min_max_columns(reports: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return reports.withColumns(
        {
            f"{prefix}_{name}": F.col(name)
            for name in attributes
            for prefix in ("min", "max")
        }
    )


def _aggregate_min_max(
    rows: DataFrame, key: Sequence[str], attributes: Sequence[str], **extra_aggs
) -> DataFrame:
    """Compute each attribute's min and max per key; they differ exactly when its values conflict."""
    return rows.groupBy(*key).agg(
        *(F.min(f"min_{name}").alias(f"min_{name}") for name in attributes),
        *(F.max(f"max_{name}").alias(f"max_{name}") for name in attributes),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _count_conflicts(min_max_df: DataFrame, entity: str, output_col: str) -> DataFrame:
    key = f"{entity}_id"
    attributes = ATTRIBUTES[entity]
    has_conflict = F.expr(
        " OR ".join(f"min_{column} < max_{column}" for column in attributes)
    )
    entities_df = _aggregate_min_max(min_max_df.dropna(subset=key), [key], attributes)
    return entities_df.agg(F.count_if(has_conflict).alias(output_col))


def _summarise_coverage(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.agg(
        F.count("*").alias("pairs"),
        F.min("dates").alias("minimum_dates"),
        F.max("dates").alias("maximum_dates"),
        F.avg("dates").alias("average_dates"),
    )
