"""Validate, clean and merge submitted forms into one record per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.bands import first_match
from shelfcast.functions.text import null_if_empty, strip
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.reshape import with_columns_once
from shelfcast.sources.schemas import STORE_PRODUCT_KEY, SCHEMAS
from shelfcast.star.dimensions import Dimensions

FORM_ORDER = ("submitted_at", "submission_id")
# Stored with each record to break timestamp ties deterministically, regardless of batching.
AUDIT_COLUMNS = ("first_submission_id", "last_submission_id")
MAX_NOTE_LENGTH = 500


def clean_note() -> Column:
    """Trim ``notes`` and truncate it to ``MAX_NOTE_LENGTH``; return null if empty."""
    return null_if_empty(F.substring(strip("notes"), 1, MAX_NOTE_LENGTH))


@dataclass(frozen=True)
class RecordTable:
    """Definition of an operational table and its source forms.

    ``parsed`` returns the columns parsed from raw input, for use by ``faults`` and ``cleaned``.
    ``faults`` returns the rejection rules in evaluation order. ``cleaned`` returns the columns
    that are normalised before storage. ``kept`` columns come from a record's earliest form and
    ``revised`` columns from its latest. ``day`` names the date key column, if any, by which the
    table is partitioned and merged.
    """

    name: str
    forms: str
    id_column: str
    key: tuple[str, ...]
    parsed: Callable[[], Mapping[str, Column]]
    faults: Callable[[], Mapping[str, Column]]
    cleaned: Callable[[], dict[str, Column]]
    revised: tuple[str, ...]
    kept: tuple[str, ...] = ()
    day: str | None = None

    def check(self, forms: DataFrame, catalog: Dimensions) -> DataFrame:
        """Parse and validate forms; ``reason`` is the first failed rule, or null if valid."""
        parsed = with_columns_once(forms, self.parsed())
        rules = {
            **self.faults(),
            "not_in_catalog": F.expr("NOT (known_store AND known_product)"),
        }
        return catalog.flag(parsed).select(
            *parsed.columns, first_match(rules).alias("reason")
        )

    def rejected(self, validated: DataFrame) -> DataFrame:
        """Return the forms that failed validation, as submitted, with their ``reason``."""
        return validated.filter("reason IS NOT NULL").select(
            *SCHEMAS[self.forms].names, "reason"
        )

    def accepted(self, validated: DataFrame) -> DataFrame:
        """Return the forms that passed validation, cleaned but not deduplicated."""
        return (
            validated.filter("reason IS NULL")
            .withColumns(self.cleaned())
            .drop("reason")
        )

    def as_records(self, validated: DataFrame) -> DataFrame:
        """Convert each accepted form to a separate record with a null ID."""
        return self.accepted(validated).select(
            F.lit(None).cast("bigint").alias(self.id_column),
            *self.key,
            *self.kept,
            *self.revised,
            *(
                F.col("submitted_at").alias(name)
                for name in ("created_at", "updated_at")
            ),
            *(F.col("submission_id").alias(name) for name in AUDIT_COLUMNS),
        )

    def fold(self, versions: DataFrame) -> DataFrame:
        """Merge any mix of existing records and ``as_records`` output into one record per key.

        Only min and max aggregates are used, so order, batching and duplicates don't affect the
        result, and hot keys are partially aggregated before the shuffle. A new record uses its
        first submission ID as its ID, which is unique without a central sequence; an existing
        record keeps its ID.
        """
        first_id, last_id = AUDIT_COLUMNS
        merged = versions.groupBy(*self.key).agg(
            F.coalesce(F.max(self.id_column), F.min(first_id)).alias(self.id_column),
            F.min(F.struct("created_at", first_id, *self.kept)).alias("first"),
            F.max(F.struct("updated_at", last_id, *self.revised)).alias("last"),
        )
        return merged.select("*", "first.*", "last.*").select(*versions.columns)

    def receipts(self, validated: DataFrame, records: DataFrame) -> DataFrame:
        """Return the outcome of each validated form, given the ``records`` written by its merge.

        A record's ID is the submission ID of the form that created it, so ``is_new`` is stable
        when a batch is replayed.
        """
        form_cols = (*FORM_ORDER, *STORE_PRODUCT_KEY)
        saved = self.accepted(validated).select(*dict.fromkeys((*form_cols, *self.key)))
        saved = lookup_join(saved, records.select(*self.key, self.id_column), self.key)
        rejected = self.rejected(validated).select(*form_cols, "reason")
        is_new = F.col("submission_id").eqNullSafe(F.col(self.id_column))
        all_forms = saved.unionByName(rejected, allowMissingColumns=True)
        return all_forms.withColumns({"saved": F.isnull("reason"), "is_new": is_new})
