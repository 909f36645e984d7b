"""Sales drivers: price, calendar, promotions, weather and stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.analysis.measures import (
    build_rollup_aggregates,
    get_measure_columns,
    tally,
)
from shelfcast.functions import bands, exact
from shelfcast.operators.reshape import explode_records

_WEATHER_NAMES = {
    "precpt": "precipitation",
    "avg_temperature": "temperature",
    "avg_humidity": "humidity",
    "avg_wind_level": "wind",
}


def aggregate_sales_by_factor(facts: DataFrame) -> DataFrame:
    """Aggregate sales by band for six factors, rolling up one aggregation by band combination."""
    factors = {
        "discount": bands.discount_band(F.col("discount")),
        "holiday": F.col("holiday_flag"),
        "activity": F.col("activity_flag"),
        "rain": bands.rain_band(F.col("precpt")),
        "temperature": bands.temperature_band(F.col("avg_temperature")),
        "stockout": F.col("stockout_flag"),
    }
    grouped_by_bands = facts.groupBy(
        *(band.alias(name) for name, band in factors.items())
    )
    exploded_factors = explode_records(
        {"factor": name, "band": F.col(name).cast("string")} for name in factors
    )
    return (
        grouped_by_bands.agg(*tally())
        .select("*", exploded_factors)
        .groupBy("factor", "band")
        .agg(*build_rollup_aggregates())
        .select(
            "factor",
            "band",
            *get_measure_columns(
                "observations", "avg_sales", "total_sales", "zero_sales_pct"
            ),
        )
    )


def compute_weather_correlations(facts: DataFrame) -> DataFrame:
    """Return one row with the Pearson correlation between daily sales and each weather column."""
    numeric_facts = facts.withColumns(
        {name: F.col(name).cast("double") for name in ("sale_amount", *_WEATHER_NAMES)}
    )
    return numeric_facts.agg(
        *(
            exact.correlation("sale_amount", column).alias(f"sales_{name}_corr")
            for column, name in _WEATHER_NAMES.items()
        )
    )
