"""Queries that analyze driver, passenger and device behaviour."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import decode, devices, drivers, nearest, passengers, trips
from hailgrid.operators.steady_state import compute_steady_state
from hailgrid.schemas import DRIVER, PASSENGER, TRIP
from hailgrid.sources.dataset import Dataset


def app_open_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zero-vehicle rate and trip conversion rate of app opens per cell, model and day.

    `lost_demand` estimates the trips lost to zero-vehicle app opens. A rate is null when its
    denominator is 0.
    """
    dataset = Dataset(spark, data_dir)
    counted_events = decode.filter_counted_events(dataset.decoded(PASSENGER, TRIP))
    return passengers.compute_daily_conversion(counted_events, dataset.ratios())


def distinct_passenger_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand from distinct passengers, since those who find no vehicle tend to retry.

    Returns both message-level and passenger-level counts and demand for each key with demand.
    """
    dataset = Dataset(spark, data_dir)
    counted_events = decode.filter_counted_events(dataset.decoded(PASSENGER, TRIP))
    return passengers.compute_unique_passenger_demand(counted_events, dataset.ratios())


def net_trip_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract cancelled trip requests from each key's demand.

    A cancellation applies to the original request's bucket, even if it arrives early, late or more
    than once.
    """
    dataset = Dataset(spark, data_dir)
    counted_events = decode.filter_counted_events(dataset.decoded(PASSENGER, TRIP))
    return trips.compute_net_demand(
        counted_events, dataset.trip_updates(), dataset.ratios()
    )


def trip_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip request outcomes and wait times per cell, model and day.

    A request is served, cancelled, expired or unresolved. Wait time is measured up to the first
    pickup. A served request is `tracked` if its trip appears in a driver report.
    """
    dataset = Dataset(spark, data_dir)
    requests = decode.filter_counted_events(dataset.decoded(TRIP))
    return trips.compute_fulfilment(
        requests, dataset.trip_updates(), _read_driver_events(spark, data_dir)
    )


def passenger_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each passenger's app opens into searches and flag those that ended in a trip.

    A gap of more than ten minutes ends a search. An unbooked search with no vehicle offered counts
    as one lost ride, regardless of how many app opens it contributed to demand.
    """
    return passengers.sessionize_searches(
        decode.filter_valid_events(Dataset(spark, data_dir).decoded(PASSENGER, TRIP))
    )


def offered_pickup_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail of the shortest ETA offered on app open, per cell and model.

    A cell counts as served even if all its vehicles are far away and few passengers will wait.
    """
    return passengers.summarize_offered_etas(
        decode.filter_counted_events(Dataset(spark, data_dir).decoded(PASSENGER))
    )


def stale_vehicle_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the vehicles offered on app open against their drivers' latest reports.

    An app open that lists only busy or inactive drivers is unmet demand that the counts miss.
    """
    decoded = Dataset(spark, data_dir).decoded(DRIVER, PASSENGER)
    return passengers.compute_offer_freshness(decode.filter_valid_events(decoded))


def distinct_free_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supply from distinct drivers, since a driver may report many times per bucket.

    For each key with supply, counts the free reports, the distinct drivers who sent them, and the
    drivers still free in that cell as of their last report in the bucket.
    """
    return drivers.count_free_drivers(_read_driver_events(spark, data_dir))


def time_weighted_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's supply as the total time drivers were free.

    Unlike a report count, this is independent of a device's reporting frequency.
    """
    return drivers.free_time(_read_driver_events(spark, data_dir))


def gap_filled_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover supply from free reports with a missing position or model.

    Missing values are forward-filled from the driver's last complete report within ten minutes.
    Returns the counted and recovered supply for each key whose supply increases.
    """
    return devices.gap_filled_supply(_read_driver_events(spark, data_dir))


def driver_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's daily free, busy and off-shift time from status reports.

    A status applies until the driver's next report, unless the gap exceeds ten minutes. Utilisation
    is busy time divided by on-shift time.
    """
    return drivers.utilisation(_read_driver_events(spark, data_dir))


def driver_idle_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drivers' idle time until their next trip, by the cell in which they became free.

    Long waits indicate oversupplied cells. A wait that ends in a reporting gap or with the driver
    going off shift is counted but has no duration.
    """
    return drivers.idle_waits(_read_driver_events(spark, data_dir))


def driver_trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each trip's start and end times and locations from driver reports.

    Returns one row per driver and trip. Trip requests contain only the pickup, so this is the only
    source of destinations. Reports with an implausible timestamp or position are not used as
    endpoints and are counted in `implausible_reports`.
    """
    events = _read_driver_events(spark, data_dir)
    return drivers.trip_legs(events, devices.find_position_faults(events))


def driver_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each driver's clock offset, which shifts their supply into the wrong buckets.

    The offset is a message's text timestamp minus its epoch timestamp. The median offset classifies
    a device as ok, reporting local time, or drifting.
    """
    return devices.clock_offsets(_read_driver_events(spark, data_dir))


def clock_corrected_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute supply after correcting timestamps from devices that report local time.

    These devices are hours ahead of or behind nearby passengers. Returns the counted and corrected
    supply for each key that changes.
    """
    return devices.timezone_corrected_supply(_read_driver_events(spark, data_dir))


def driver_position_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with invalid positions, which attribute supply to the wrong cells.

    Returns one row per invalid report with its fault: no GPS fix, out-of-range coordinates, or a
    physically impossible jump. Jumps are checked against both the previous and next report, so the
    valid report after a jump is not flagged.
    """
    return devices.find_position_faults(_read_driver_events(spark, data_dir))


def driver_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count driver moves between cells, including how many are made without a passenger.

    A move is a pair of consecutive reports from one driver in different cells within ten minutes.
    Returns one row per origin-destination pair with its move count, driver count and mean duration.
    """
    return drivers.aggregate_cell_flows(
        drivers.get_driver_moves(
            decode.filter_located_events(_read_driver_events(spark, data_dir))
        )
    )


def driver_flow_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's steady-state share of the fleet from observed driver moves.

    This is PageRank over the cells, with each move as an edge. A high share in a low-demand cell
    indicates that drivers get stranded there.
    """
    return compute_steady_state(
        drivers.get_driver_moves(
            decode.filter_located_events(_read_driver_events(spark, data_dir))
        )
    )


def nearest_free_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each zero-vehicle app open to the nearest driver who had recently reported as free.

    A nearby match means the dispatch search radius was too small. No match means a real shortage.
    """
    decoded = Dataset(spark, data_dir).decoded(DRIVER, PASSENGER)
    return nearest.find_nearest_free_driver(decode.filter_counted_events(decoded))


def _read_driver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.filter_valid_events(Dataset(spark, data_dir).decoded(DRIVER))
