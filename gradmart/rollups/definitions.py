"""Definitions of the nine dashboard rollups, each a materialized aggregation of one fact table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from gradmart.model.dimensions import HIERARCHY
from gradmart.model.measures import resolve_measures
from gradmart.model.policy import STANDARD_POLICY, Policy
from gradmart.model.tables import CHOICES, OUTCOMES, RATINGS, Table
from gradmart.operators.measures import Measure, get_required_members

WEEK = "minggu_snapshot"
PERIODS = (WEEK, "bulan_snapshot", "tahun_snapshot")


@dataclass(frozen=True)
class Rollup:
    """A rollup's fact table, grouping members and measures. Measures given by name are resolved using `policy`."""

    name: str
    fact: Table
    members: tuple[str, ...]
    asked: tuple[str | Measure, ...]
    policy: Policy = STANDARD_POLICY

    @property
    def measures(self) -> tuple[Measure, ...]:
        return tuple(resolve_measures(self.asked, self.policy))

    @property
    def inputs(self) -> list[str]:
        """The grouping members plus the members required by the measures."""
        return list(
            dict.fromkeys([*self.members, *get_required_members(self.measures)])
        )

    @property
    def period(self) -> str | None:
        """The finest time grain in the grouping. Each period is a partition, written, replaced and read separately."""
        return next((member for member in PERIODS if member in self.members), None)

    def under(self, policy: Policy) -> "Rollup":
        return replace(self, policy=policy)

    @property
    def fingerprint(self) -> str:
        """A hash of the definition, used to invalidate stored rollups built from an older one."""
        return sha256(
            repr((self.fact.name, self.period, self.members, self.measures)).encode()
        ).hexdigest()


def define_rollup(
    name: str,
    fact: Table,
    members: Sequence[str],
    measures: Sequence[str | Measure],
    policy: Policy | None = None,
) -> Rollup:
    """Define a rollup from named measures, custom measures or both.

    Named measures use the warehouse's policy at refresh time, unless pinned by an explicit `policy`.
    """
    requested_measures = tuple(
        resolve_measures(measures, policy) if policy else measures
    )
    return Rollup(
        name, fact, tuple(members), requested_measures, policy or STANDARD_POLICY
    )


# Every dashboard can be filtered by programme, cohort and snapshot week, so every rollup has these members.
GLOBAL_FILTERS = (*HIERARCHY, "tahun_lulus", WEEK)

MAIN_ROLLUP = define_rollup(
    "rollup_main",
    OUTCOMES,
    [*GLOBAL_FILTERS, "tahun_snapshot", "status_label"],
    [
        "responses",
        "absorbed",
        "fast_placement",
        "job_wait_avg",
        "pay_avg",
        "field_match",
        "field_mismatch",
    ],
)
JOB_WAIT_ROLLUP = define_rollup(
    "rollup_job_wait",
    OUTCOMES,
    GLOBAL_FILTERS,
    [
        "wait_under_3",
        "wait_3_to_6",
        "wait_over_6",
        "job_wait_avg",
        "job_wait_min",
        "job_wait_max",
    ],
)
PAY_ROLLUP = define_rollup(
    "rollup_pay",
    OUTCOMES,
    [*GLOBAL_FILTERS, "status_label"],
    [
        "pay_avg",
        "pay_min",
        "pay_max",
        "wage_above",
        "wage_below",
        "wage_comparable",
        "responses",
    ],
)
JOB_FIT = define_rollup(
    "rollup_job_fit",
    OUTCOMES,
    [*GLOBAL_FILTERS, "field_fit_label", "level_fit_label"],
    ["responses", "field_match", "field_mismatch"],
)
BY_EMPLOYER = define_rollup(
    "rollup_employers",
    OUTCOMES,
    [
        *GLOBAL_FILTERS,
        "label_jenis_perusahaan",
        "employer_reach",
        "employer_city",
        "employer_province",
    ],
    ["responses"],
)
BY_BUSINESS = define_rollup(
    "rollup_businesses",
    OUTCOMES,
    [
        *GLOBAL_FILTERS,
        "business_reach",
        "jabatan",
        "business_province",
        "business_city",
    ],
    ["responses", "business_wait_avg", "business_wait_min", "business_wait_max"],
)
FURTHER_STUDY = define_rollup(
    "rollup_further_study",
    OUTCOMES,
    [*GLOBAL_FILTERS, "perguruan_tinggi", "program_studi", "sumber_biaya"],
    ["responses"],
)
SCORES = define_rollup(
    "rollup_ratings",
    RATINGS,
    [
        *GLOBAL_FILTERS,
        "kode_field",
        "label_pertanyaan",
        "kategori_pertanyaan",
        "grup_gap",
    ],
    ["rating_avg", "rating_min", "rating_max", "rating_count"],
)
REASONS = define_rollup(
    "rollup_choices",
    CHOICES,
    [*GLOBAL_FILTERS, "kode_field", "label_pertanyaan", "kategori_pertanyaan"],
    ["choice_count", "choice_respondents"],
)

DASHBOARD_ROLLUPS = (
    MAIN_ROLLUP,
    JOB_WAIT_ROLLUP,
    PAY_ROLLUP,
    JOB_FIT,
    BY_EMPLOYER,
    BY_BUSINESS,
    FURTHER_STUDY,
    SCORES,
    REASONS,
)

# Yearly groups span multiple loads, so a new load must be merged into the stored groups rather than appended.
YEARLY_SCORES = define_rollup(
    "rollup_ratings_by_year",
    RATINGS,
    [*HIERARCHY, "kode_field", "tahun_snapshot"],
    ["rating_count", "rating_avg", "rating_min", "rating_max"],
)
