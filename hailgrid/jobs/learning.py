"""Batch jobs that fit models to the usable totals and persist the results."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailgrid.models import forecast, ratio_fit
from hailgrid.operators.ratios import generate_entity_id
from hailgrid.session import truncate_lineage
from hailgrid.sinks.table import overwrite_table


def forecast_demand(
    usable_totals: DataFrame, output: str, days: int, held_out_days: int = 0
) -> DataFrame:
    """Fit a model, save it to `output` and return an hourly `forecast` per area for `days` days.

    The last `held_out_days` days are excluded from training. The forecast starts with those days,
    so it can be evaluated against their `actual_demand`, which is null for future dates.
    """
    hourly_demand = truncate_lineage(forecast.hourly_demand(usable_totals))
    last_observed_date = (
        hourly_demand.agg(F.max("bucket_date")).first()[0] or datetime.date.today()
    )
    forecast_start = last_observed_date + datetime.timedelta(1 - held_out_days)
    model = overwrite_table(
        forecast.fit(hourly_demand.filter(col("bucket_date") < forecast_start)), output
    )
    return (
        forecast.predict(
            model, [forecast_start + datetime.timedelta(day) for day in range(days)]
        )
        .join(hourly_demand, ["area_id", "bucket_date", "hour"], "left")
        .withColumn("is_past", col("bucket_date") <= last_observed_date)
        .selectExpr(
            "area_id",
            "timestampadd(HOUR, hour, timestamp(bucket_date)) AS hour_start",
            "if(is_past, coalesce(demand, 0), NULL) AS actual_demand",
            "forecast",
        )
    )


def fit_ratio_store(
    usable_totals: DataFrame, output: str, held_out_days: int = 0
) -> DataFrame:
    """Write fitted ratios to a ratio store at `output`, and return them with per-cell counts."""
    fitted_ratios = ratio_fit.fit_ratios(usable_totals, held_out_days)
    entries = fitted_ratios.withColumn("entity_id", generate_entity_id())
    overwrite_table(
        entries.selectExpr("entity_id", "cell_id", "fitted_ratio AS ratio"), output
    )
    return fitted_ratios
