"""Institution-specific code lists and thresholds that are not part of the source data."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

# Rating scale bounds, and the value of a selected checkbox.
MIN_SCORE = 1
MAX_SCORE = 5
SELECTED_VALUE = 1


@dataclass(frozen=True)
class Policy:
    """Rules for which answers count towards each indicator. Codes are strings, so '01' does not match '1'.

    Status codes: 0 no answer, 1 employed, 2 not yet able to work, 3 self-employed, 4 studying,
    5 seeking work, 6 studying and employed, 7 studying and self-employed.
    Field-fit codes range from 1 (very close) to 5 (unrelated); by default 3 is neither a match nor a mismatch.

    Indicators filter on codes rather than surrogate keys, because keys change when a warehouse is rebuilt.
    """

    unanswered: str = "0"
    absorbed: tuple[str, ...] = ("1", "3", "4", "6", "7")
    working: tuple[str, ...] = ("1", "3", "6", "7")
    employed: tuple[str, ...] = ("1", "6")
    self_employed: tuple[str, ...] = ("3", "7")
    field_match: tuple[str, ...] = ("1", "2")
    field_mismatch: tuple[str, ...] = ("4", "5")
    fast_placement_months: int = 6
    short_wait_months: int = 3
    long_wait_months: int = 6
    wage_factor: Decimal = Decimal("1.2")

    @classmethod
    def from_json(cls, overrides: Mapping[str, object]) -> "Policy":
        """Build a policy from a parsed JSON object, using the defaults for omitted fields."""
        fields = {
            name: tuple(map(str, value)) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
        return cls(
            **fields
            | {"wage_factor": Decimal(str(fields.get("wage_factor", cls.wage_factor)))}
        )


STANDARD_POLICY = Policy()
