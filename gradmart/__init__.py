"""Graduate-outcome analytics on Spark: requests, rollups, loads and live tables over a star schema."""

from gradmart.model import tables
from gradmart.model.measures import measure
from gradmart.model.policy import Policy
from gradmart.operators.filters import (
    compare,
    contains,
    equals,
    is_set,
    none_of,
    one_of,
)
from gradmart.operators.measures import (
    count,
    count_distinct,
    difference,
    greatest,
    least,
    mean,
    ratio,
    total,
)
from gradmart.plans.access import scoped
from gradmart.plans.hierarchy import drill, drill_trail, subtotals
from gradmart.plans.requests import summarize, summarize_across
from gradmart.plans.snapshots import at_week
from gradmart.plans.star import Versions, label
from gradmart.session import build_session
from gradmart.sources.export import Export
from gradmart.sources.jdbc import Database
from gradmart.sources.store import TableStore
from gradmart.sources.warehouse import Warehouse, open_warehouse

__all__ = [
    "Database",
    "Export",
    "Policy",
    "TableStore",
    "Versions",
    "Warehouse",
    "at_week",
    "build_session",
    "compare",
    "contains",
    "count",
    "count_distinct",
    "difference",
    "drill",
    "drill_trail",
    "equals",
    "greatest",
    "is_set",
    "label",
    "least",
    "mean",
    "measure",
    "none_of",
    "one_of",
    "open_warehouse",
    "ratio",
    "scoped",
    "subtotals",
    "summarize",
    "summarize_across",
    "tables",
    "total",
]
