"""Change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FLOAT_TOLERANCE = 1e-9


def find_changed_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the new and updated rows in ``after``, flagging new ones as ``inserted``.

    Changes to or from null count as updates; floating-point differences within tolerance don't.
    """
    dtypes = {name: dtype for name, dtype in after.dtypes if name not in key}

    def has_changed(name: str) -> Column:
        old, new = F.col("_old")[name], F.col(name)
        is_distinct = ~new.eqNullSafe(old)
        if dtypes[name] != "double":
            return is_distinct
        return F.coalesce(F.abs(new - old) > _FLOAT_TOLERANCE, is_distinct)

    joined = after.join(
        before.select(*key, F.struct(*dtypes).alias("_old")), list(key), "left"
    )
    changed = joined.filter(reduce(or_, map(has_changed, dtypes), F.isnull("_old")))
    return changed.select(*after.columns, F.isnull("_old").alias("inserted"))
