"""Queries that train, save and evaluate models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from hailgrid.jobs.learning import fit_ratio_store, forecast_demand
from hailgrid.models import conversion, profiles
from hailgrid.schemas import PASSENGER, TRIP
from hailgrid.session import truncate_lineage, new_scratch_path
from hailgrid.sinks.table import overwrite_table
from hailgrid.sources.dataset import Dataset


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's hourly demand two days ahead and return it alongside the actuals.

    The last two stored days are held out. The model is trained on the remaining days and saved.
    """
    usable_totals = Dataset(spark, data_dir).usable_totals()
    model_path = new_scratch_path(spark, "forecast-model")
    return forecast_demand(usable_totals, model_path, days=2, held_out_days=2)


def cell_ratio_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a stable ratio for each cell and write the results in ratio store format.

    The last four days are held out, and their counts are returned for validation.
    """
    usable_totals = Dataset(spark, data_dir).usable_totals()
    return fit_ratio_store(
        usable_totals, new_scratch_path(spark, "fitted-ratios"), held_out_days=4
    )


def trip_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip conversion model on earlier days and score the last day's app opens.

    An app open converts if the passenger requests a trip within ten minutes. The model uses the
    offered vehicles and the cell as features, and is saved for scoring new app opens.
    """
    examples = truncate_lineage(
        conversion.build_training_examples(
            Dataset(spark, data_dir).decoded(PASSENGER, TRIP)
        )
    )
    publish_date = to_date("publish_time")
    last_date = examples.agg(F.max(publish_date)).first()[0]
    model = conversion.ConversionModel.fit(examples.filter(publish_date < last_date))
    model.save(new_scratch_path(spark, "conversion-model"))
    predictions = model.score(examples.filter(publish_date == last_date))
    return predictions.select("message_id", "kind", "converted", "probability")


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into four clusters by daily profile, such as morning-peak and night-peak areas.

    Writes each cluster's mean profile (centroid) and returns each cell's distance to its centroid.
    """
    clustered_cells = profiles.cluster_profiles(
        profiles.daily_profiles(Dataset(spark, data_dir).usable_totals())
    )
    centroids = overwrite_table(
        profiles.mean_profiles(clustered_cells),
        new_scratch_path(spark, "mean-profiles"),
    )
    return profiles.with_distance(clustered_cells, centroids).drop("profile")
