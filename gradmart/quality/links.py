"""Control totals for the foreign keys from the fact tables to the questionnaire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.model.dimensions import FIELD_FIT, LEVEL_FIT, STATUS
from gradmart.operators.rows import explode_entries, union_by_name
from gradmart.plans.requests import summarize
from gradmart.sources.warehouse import Warehouse

LOAD_DATE = "tanggal_refresh"


def summarize_questionnaire_references(warehouse: Warehouse) -> DataFrame:
    """Return fact row counts and related measures per foreign key (`link`), load date and option or indicator.

    Run this on a newly opened export: an incorrectly mapped table shows up as null labels or as absorption under the
    wrong status. Each fact row is counted once per foreign key, and each fact table is read once.
    """
    roles = [dimension.role for dimension in (STATUS, FIELD_FIT, LEVEL_FIT)]
    code_measures = ["absorbed", "field_match"]
    members = [f"{role}_{member}" for role in roles for member in ("key", "label")]
    link_entries = [
        {
            "link": F.lit(role),
            "business_key": F.col(f"{role}_key"),
            "label": F.col(f"{role}_label"),
        }
        for role in roles
    ]
    outcomes_df = summarize(
        warehouse, ["responses", *code_measures], [LOAD_DATE, *members]
    )
    options_df = explode_entries(
        outcomes_df, [LOAD_DATE, "responses", *code_measures], link_entries
    )
    totals = [
        F.sum("responses").alias("fact_rows"),
        *(F.sum(name).alias(name) for name in code_measures),
    ]
    summary_dfs = [
        options_df.groupBy("link", LOAD_DATE, "business_key", "label").agg(*totals)
    ]
    for link, measures in {
        "rating": ["rating_count", "rating_avg"],
        "choice": ["choice_count"],
    }.items():
        indicators_df = summarize(
            warehouse, measures, [LOAD_DATE, "kode_field", "label_pertanyaan"]
        )
        renamed_df = indicators_df.toDF(
            LOAD_DATE, "business_key", "label", "fact_rows", *measures[1:]
        )
        summary_dfs.append(renamed_df.withColumn("link", F.lit(link)))
    return union_by_name(summary_dfs)
