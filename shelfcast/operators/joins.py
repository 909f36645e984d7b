"""Skew-tolerant equi-joins.

No broadcast hints are used. Spark broadcasts a side if runtime statistics show it is small, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NGRAM_LENGTH = 6


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``df`` with a null-safe join on ``key``.

    Adaptive query execution can't split a hot key while an aggregate before or after the join
    shares the join's partitioning. A null-safe comparison partitions differently from any
    ``groupBy``, so this join always gets its own shuffles and skewed partitions can be split.
    """
    aliases = {name: f"_looked_up_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``batch``. A small batch avoids shuffling them."""
    return df.join(batch.select(*key).distinct(), list(key), "left_semi")


def flag_existing_keys(
    df: DataFrame, parent: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true if ``key`` is non-null and in ``parent``."""
    parent_keys = parent.select(key).dropna().distinct().withColumn(flag, F.lit(True))
    return lookup_join(df, parent_keys, [key], "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add each group's row count without shuffling the whole group into one task."""
    return lookup_join(
        df, df.groupBy(group_col).agg(F.count("*").alias(output_col)), [group_col]
    )


def find_substring_matches(
    substrings: DataFrame, substring_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Return the distinct (substring, text) pairs where the text contains the non-empty substring.

    Texts are indexed by all their n-grams of up to ``_NGRAM_LENGTH`` characters. A matching text
    is always indexed under the substring's prefix, so an equi-join finds every candidate. Each
    candidate is then checked for the full substring.
    """
    ngrams = (
        texts.select(text_col)
        .filter(F.length(text_col) > 0)
        .distinct()
        .select(
            text_col,
            F.explode(F.sequence(F.lit(1), F.length(text_col))).alias("_start"),
        )
        .select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(_NGRAM_LENGTH))).alias("_length")
        )
        .select(text_col, F.substr(text_col, "_start", "_length").alias("_gram"))
        .distinct()
    )
    prefixes = substrings.select(
        substring_col, F.substring(substring_col, 1, _NGRAM_LENGTH).alias("_gram")
    )
    candidates = lookup_join(prefixes.distinct(), ngrams, ["_gram"])
    return candidates.filter(F.contains(text_col, substring_col)).select(
        substring_col, text_col
    )
