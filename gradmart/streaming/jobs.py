"""Jobs that backfill a live view by replaying a stored table as a stream, and return the view.

`target` is the directory of the live views. Rerunning a job with the same target resumes after the last
committed micro-batch and processes newly added files with exactly-once semantics. Views over fact tables
also retract rows that have since been updated, deleted or relabelled.
"""

from pyspark.sql import DataFrame, SparkSession

from gradmart.sources.warehouse import Source, open_warehouse
from gradmart.streaming.views import (
    LiveAbsorption,
    LiveAnswers,
    LiveChoices,
    LiveOutcomes,
    LiveSubmissionCounts,
)


def live_outcomes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Aggregate the outcome stream into headline measures per programme and week.

    Keeps the main chart current without a weekly rebuild. Late-arriving rows for old snapshots are always counted.
    """
    return LiveOutcomes(open_warehouse(spark, source), target).fill()


def live_choices(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count selections and distinct graduates per reason and month from the stream of selected reasons.

    The distinct count is exact: a graduate who appears in several batches or loads in a month is counted once.
    """
    return LiveChoices(open_warehouse(spark, source), target).fill()


def live_submission_counts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate the submission stream and count submissions per programme and day.

    Used to monitor a campaign. Submissions are grouped by the UTC date they were filled in, and count as late if
    received more than 24 hours after being filled in.
    """
    return LiveSubmissionCounts(open_warehouse(spark, source), target).fill()


def live_answers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain each graduate's latest answers from the submission stream.

    Submissions are ordered by event time, so a late-arriving older one never overwrites a newer one. Submissions
    without a graduate go to a quarantine table.
    """
    return LiveAnswers(open_warehouse(spark, source), target).fill()


def live_absorption(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Aggregate the submission stream into absorption per programme, retracting superseded answers.

    Previews, between loads, what new submissions will add to the next snapshot. A graduate who resubmits under a
    different programme is reassigned to it.
    """
    return LiveAbsorption(open_warehouse(spark, source), target).fill()
