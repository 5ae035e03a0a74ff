"""Named measure definitions for the three fact tables."""

from collections.abc import Iterable
from functools import cache

from gradmart.model.policy import STANDARD_POLICY, Policy
from gradmart.model.tables import CHOICES, FACTS, OUTCOMES, RATINGS, Table
from gradmart.operators.filters import compare, equals, none_of, one_of
from gradmart.operators.measures import (
    Measure,
    count,
    count_distinct,
    greatest,
    least,
    mean,
    get_required_members,
    ratio,
    total,
)

JOB_WAIT = "masa_tunggu_bekerja"


def _build_summary_measures(prefix: str, member: str) -> list[Measure]:
    return [
        mean(f"{prefix}_avg", member),
        least(f"{prefix}_min", member),
        greatest(f"{prefix}_max", member),
    ]


def _build_outcome_measures(policy: Policy) -> list[Measure]:
    def count_working_with_wait(name: str, *bounds: tuple[str, int]) -> Measure:
        wait_filters = [
            compare(JOB_WAIT, operator, months) for operator, months in bounds
        ]
        return count(name, where=[one_of("status_code", policy.working), *wait_filters])

    def count_employed_with_fit(name: str, fit_codes: tuple[str, ...]) -> Measure:
        return count(
            name,
            where=[
                one_of("status_code", policy.employed),
                one_of("field_fit_code", fit_codes),
            ],
        )

    responses = count("responses")
    absorbed = count("absorbed", where=[one_of("status_code", policy.absorbed)])
    wage_above = count("wage_above", where=[equals("flag_above_ump", 1)])
    wage_comparable = count("wage_comparable", "flag_above_ump")
    return [
        responses,
        count_distinct("graduates", "id_alumni"),
        absorbed,
        count(
            "not_absorbed",
            where=[none_of("status_code", [policy.unanswered, *policy.absorbed])],
        ),
        count("unclassified", where=[one_of("status_code", [policy.unanswered, None])]),
        ratio("absorption_rate", absorbed, responses),
        # A wait of zero falls in the first band, but does not count as a fast placement.
        count_working_with_wait(
            "fast_placement", (">", 0), ("<=", policy.fast_placement_months)
        ),
        count_working_with_wait(
            "wait_under_3", (">=", 0), ("<", policy.short_wait_months)
        ),
        count_working_with_wait(
            "wait_3_to_6",
            (">=", policy.short_wait_months),
            ("<=", policy.long_wait_months),
        ),
        count_working_with_wait("wait_over_6", (">", policy.long_wait_months)),
        *_build_summary_measures("job_wait", JOB_WAIT),
        *_build_summary_measures("business_wait", "masa_tunggu_wirausaha"),
        mean("search_lead_avg", "bulan_sebelum_lulus"),
        mean("hire_lag_avg", "bulan_sesudah_lulus"),
        *_build_summary_measures("pay", "take_home_pay"),
        wage_above,
        count("wage_below", where=[equals("flag_above_ump", 0)]),
        wage_comparable,
        ratio("wage_above_rate", wage_above, wage_comparable),
        ratio("wage_coverage_rate", wage_comparable, responses),
        count_employed_with_fit("field_match", policy.field_match),
        count_employed_with_fit("field_mismatch", policy.field_mismatch),
    ]


@cache
def measures_of(fact: Table, policy: Policy = STANDARD_POLICY) -> dict[str, Measure]:
    """Return a fact table's measures under `policy`, keyed by name."""
    measures_by_fact = {
        OUTCOMES: _build_outcome_measures(policy),
        RATINGS: [
            count("rating_count"),
            *_build_summary_measures("rating", "skor"),
            total("rating_sum", "skor"),
        ],
        CHOICES: [
            count("choice_count"),
            count_distinct("choice_respondents", "id_alumni"),
        ],
    }
    return {measure.name: measure for measure in measures_by_fact[fact]}


def fact_of(name: str) -> Table:
    """Return the fact table that a named measure belongs to."""
    for fact in FACTS:
        if name in measures_of(fact):
            return fact
    raise ValueError(f"unknown measure {name!r}")


def get_fact_tables(measures: Iterable[str | Measure]) -> set[Table]:
    """Return the fact tables of the standard measures in `measures`, given by name or defined under any policy."""
    facts = set()
    for requested in measures:
        if isinstance(requested, str):
            facts.add(fact_of(requested))
            continue
        for fact in FACTS:
            standard = measures_of(fact).get(requested.name)
            if standard and get_required_members([standard]) == get_required_members(
                [requested]
            ):
                facts.add(fact)
    return facts


def measure(name: str, policy: Policy = STANDARD_POLICY) -> Measure:
    """Return the definition of a named measure under `policy`."""
    return measures_of(fact_of(name), policy)[name]


def resolve_measures(
    measures: Iterable[str | Measure], policy: Policy = STANDARD_POLICY
) -> list[Measure]:
    """Resolve measure names to their definitions, leaving `Measure` instances unchanged."""
    return [
        measure(requested, policy) if isinstance(requested, str) else requested
        for requested in measures
    ]
