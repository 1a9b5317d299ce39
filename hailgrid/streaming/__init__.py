"""Structured Streaming jobs that consume the message feeds."""

from hailgrid.streaming import alerts, closing, counting, live_ratios, monitors, people

JOBS = {
    job.name: job
    for job in (
        live_ratios.LiveRatioJob,
        alerts.ShortageAlertJob,
        closing.ClosedBucketJob,
        closing.WindowIncrementJob,
        counting.DeduplicatedCountJob,
        counting.SlidingDemandJob,
        people.DriverStateJob,
        people.DriverDropoutJob,
        people.DriverSessionJob,
        people.OpenToTripJob,
        monitors.OutcomeJob,
        monitors.FeedGapJob,
        monitors.BusiestCellJob,
    )
}
