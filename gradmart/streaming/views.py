"""Streaming materialized views. Each consumes one stream, writes to its own folder and can be read at any time.

No view uses a watermark, because late facts and submissions must always be counted. Results are independent of
arrival order, micro-batch size and restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradmart.functions.dates import utc_date
from gradmart.functions.logic import all_set
from gradmart.loading.submissions import SUBMISSION_ORDER, without_copies
from gradmart.model.dimensions import HIERARCHY
from gradmart.model.measures import resolve_measures
from gradmart.model.tables import CHOICES, OUTCOMES, RATINGS, SUBMISSIONS, Table
from gradmart.operators.aggregation import accumulate, evaluate_measures, merge_state
from gradmart.operators.measures import (
    Measure,
    get_base_aggregates,
    count,
    get_required_members,
    ratio,
)
from gradmart.operators.rows import union_by_name
from gradmart.plans.star import label
from gradmart.sources.store import Transaction
from gradmart.sources.warehouse import Warehouse
from gradmart.streaming.arrivals import (
    STATE_BUCKETS,
    deduplicate_stream,
    latest_row_changelog,
    replay,
)
from gradmart.streaming.change_feed import SIGN, replay_changes
from gradmart.streaming.live_table import CATCH_UP, LiveTable, Trigger
from gradmart.streaming.signed import RETRACTED_ROWS, SignedMeasures

LATENESS_THRESHOLD = timedelta(hours=24)


class LiveView(ABC):
    """A view maintained incrementally from a stream of `feeds_on` rows. Dimensions are static while it runs.

    The folder name includes a hash of the view definition, so a policy that changes a measure starts from empty state.
    """

    name: str
    feeds_on: Table
    keys: tuple[str, ...]
    measures: Sequence[str | Measure] = ()
    layout: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        self.warehouse = warehouse
        definition_hash = sha256(
            repr((self.keys, tuple(self.measures), *self.layout)).encode()
        ).hexdigest()[:16]
        self.table = LiveTable(
            warehouse.spark, folder, f"{self.name}-{definition_hash}", self.keys
        )

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return a stream in which each micro-batch contains the changed rows."""

    def follow(
        self, stream: DataFrame, trigger: Trigger = CATCH_UP
    ) -> list[StreamingQuery]:
        """Start the view's streaming queries, resuming from their checkpoints."""
        return [self.table.follow(self.changes(stream), trigger)]

    def read(self) -> DataFrame:
        return self.table.read()

    def fill(self) -> DataFrame:
        """Backfill the view with the warehouse rows it has not yet processed, and return its contents."""
        return self.catch_up(
            replay(
                self.warehouse, self.feeds_on, staging=f"{self.table.store.root}/replay"
            )
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the view's contents."""
        queries = self.follow(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


class LiveMeasures(LiveView):
    """Measures of one fact table grouped by any members, defaulting to the class's `measures` and `keys`.

    An input row with `sign` -1 retracts an earlier row. `fill` emits retractions for stored facts that were corrected,
    deleted or relabelled by a dimension change since its last run, so the view matches the batch result without a
    rebuild. For any other stream, missing members are looked up in the dimensions as of the row's arrival.
    """

    layout = ("signed", "labelled")

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str | None = None,
        measures: Sequence[str | Measure] | None = None,
        by: Sequence[str] | None = None,
    ):
        self.keys = self.keys if by is None else tuple(by)
        self.measures = resolve_measures(
            self.measures if measures is None else measures, warehouse.policy
        )
        super().__init__(warehouse, folder)
        self._members = [*self.keys, *get_required_members(self.measures)]
        self._signed = SignedMeasures(self.table, self.measures)

    def changes(self, stream: DataFrame) -> DataFrame:
        signed_stream = (
            stream if SIGN in stream.columns else stream.withColumn(SIGN, F.lit(1))
        )
        return self._signed.changes(
            label(self.warehouse, signed_stream, [*self._members, SIGN])
        )

    def follow(
        self, stream: DataFrame, trigger: Trigger = CATCH_UP
    ) -> list[StreamingQuery]:
        return [self.table.follow(self.changes(stream), trigger, self._signed.apply)]

    def read(self) -> DataFrame:
        return self._signed.read()

    def fill(self) -> DataFrame:
        staging_path = f"{self.table.store.root}/replay"
        return self.catch_up(
            replay_changes(
                self.warehouse, self.feeds_on, staging_path, members=self._members
            )
        )


class LiveOutcomes(LiveMeasures):
    """The headline outcome measures per programme and week."""

    name = "live_outcomes"
    feeds_on = OUTCOMES
    keys = (*HIERARCHY, "minggu_snapshot")
    measures = ("responses", "absorbed", "fast_placement", "pay_avg")


class LivePay(LiveOutcomes):
    """The headline measures plus pay range, wage counts and the number of retracted rows (`taken_back`)."""

    name = "live_pay"
    measures = (
        *LiveOutcomes.measures,
        "pay_min",
        "pay_max",
        "wage_above",
        "wage_comparable",
    )

    def read(self) -> DataFrame:
        return self._signed.read(RETRACTED_ROWS)


class LiveRatings(LiveMeasures):
    """The count, mean and range of scores per indicator and week."""

    name = "live_ratings"
    feeds_on = RATINGS
    keys = ("kode_field", "minggu_snapshot")
    measures = ("rating_count", "rating_avg", "rating_min", "rating_max")


class LiveChoices(LiveMeasures):
    """Selection counts and exact distinct graduate counts per reason and month."""

    name = "live_choices"
    feeds_on = CHOICES
    keys = ("kode_field", "bulan_snapshot")
    measures = ("choice_count", "choice_respondents")


class LiveSubmissionCounts(LiveView):
    """Distinct submission counts and late arrival counts per programme and submission date."""

    name = "live_submission_counts"
    feeds_on = SUBMISSIONS
    keys = ("submitted_on", "id_prodi")

    def changes(self, stream: DataFrame) -> DataFrame:
        events_df = stream.select(
            SUBMISSIONS.key, "id_prodi", "submitted_at", "received_at"
        )
        delay_micros = F.unix_micros("received_at") - F.unix_micros("submitted_at")
        return (
            deduplicate_stream(events_df, [SUBMISSIONS.key])
            .groupBy(utc_date("submitted_at").alias("submitted_on"), "id_prodi")
            .agg(
                F.count("*").alias("submissions"),
                F.count_if(
                    delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
                ).alias("late_submissions"),
                F.max("received_at").alias("last_received_at"),
            )
        )


class LiveAnswers(LiveView):
    """Each graduate's latest answers. Submissions without a graduate ID go to the `quarantine` table."""

    name = "live_answers"
    feeds_on = SUBMISSIONS
    keys = ("id_alumni",)

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        super().__init__(warehouse, folder)
        self.quarantine = LiveTable(
            warehouse.spark, self.table.store.root, "quarantine", [SUBMISSIONS.key]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        answers_df = _select_answers(stream)
        latest_answer = F.max_by(
            F.struct(*answers_df.columns[1:]), F.struct(*SUBMISSION_ORDER)
        )
        return (
            deduplicate_stream(answers_df, [SUBMISSIONS.key])
            .groupBy("id_alumni")
            .agg(latest_answer.alias("latest"), F.count("*").alias("submissions"))
            .select("id_alumni", "latest.*", "submissions")
        )

    def follow(
        self, stream: DataFrame, trigger: Trigger = CATCH_UP
    ) -> list[StreamingQuery]:
        quarantine_query = self.quarantine.follow(
            stream.where(~all_set("id_alumni")), trigger, self._set_aside
        )
        return [*super().follow(stream, trigger), quarantine_query]

    def _set_aside(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(txn, without_copies(batch_df), batch_id)


class LiveAbsorption(LiveView):
    """Absorption per programme, based on each graduate's latest submission.

    The table holds sums and counts per programme, and the streaming state holds each graduate's answer. A micro-batch
    adds its graduates' new answers and subtracts the superseded ones, so only the affected state buckets are read.
    """

    name = "live_absorption"
    feeds_on = SUBMISSIONS
    keys = ("id_prodi",)
    layout = (f"{STATE_BUCKETS} buckets",)

    def __init__(self, warehouse: Warehouse, folder: str | None = None):
        graduates, absorbed, pay_avg = resolve_measures(
            [count("graduates"), "absorbed", "pay_avg"], warehouse.policy
        )
        self.measures = [
            graduates,
            absorbed,
            ratio("absorption_rate", absorbed, graduates),
            pay_avg,
        ]
        super().__init__(warehouse, folder)

    def changes(self, stream: DataFrame) -> DataFrame:
        answers_df = (
            _select_answers(stream)
            .drop("id_perusahaan")
            .withColumn("submitted_at", F.unix_micros("submitted_at"))
        )
        return latest_row_changelog(answers_df, "id_alumni", SUBMISSION_ORDER)

    def follow(
        self, stream: DataFrame, trigger: Trigger = CATCH_UP
    ) -> list[StreamingQuery]:
        return [self.table.follow(self.changes(stream), trigger, self._apply)]

    def read(self) -> DataFrame:
        return evaluate_measures(self.table.read(), self.keys, self.measures)

    def _apply(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        negated_exprs = {
            agg.name: F.when(F.col("sign") < 0, -agg.value())
            for agg in get_base_aggregates(self.measures)
        }
        changes_df = accumulate(batch_df, [*self.keys, "sign"], self.measures)
        state_dfs = [
            changes_df.withColumns(
                {name: F.coalesce(expr, name) for name, expr in negated_exprs.items()}
            )
        ]
        if self.table.name in txn:
            state_dfs.append(self.table.read(txn))
        totals_df = merge_state(union_by_name(state_dfs), self.keys, self.measures)
        txn.replace(self.table.name, totals_df.where(F.col("graduates") > 0))


LIVE_VIEWS = {
    view.name: view
    for view in (
        LiveOutcomes,
        LivePay,
        LiveRatings,
        LiveChoices,
        LiveSubmissionCounts,
        LiveAnswers,
        LiveAbsorption,
    )
}


def _select_answers(submissions: DataFrame) -> DataFrame:
    return submissions.where(all_set("id_alumni")).select(
        "id_alumni",
        SUBMISSIONS.key,
        "submitted_at",
        "id_prodi",
        F.col("f8.kode").alias("status_code"),
        "perusahaan.id_perusahaan",
        "take_home_pay",
    )
