"""Deduplicate raw submissions and extract their answers.

A submission may be delivered more than once, producing exact duplicates. A graduate may also submit several
times; the latest by submission time takes precedence, regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import utc_date
from gradmart.functions.logic import all_set
from gradmart.functions.options import option_key
from gradmart.model.dimensions import FIELD_FIT, LEVEL_FIT, STATUS, Dimension
from gradmart.model.tables import (
    AMOUNT_FIELDS,
    SCORE_FIELDS,
    SUBMISSIONS,
    MULTI_SELECT_FIELDS,
)
from gradmart.operators.rows import last_per_key

SUBMISSION_ORDER = ("submitted_at", "id_respons")
STUDY_KEY = ("perguruan_tinggi", "program_studi")

# For each single-choice question: its column in a submission, and the `jenis` of its options.
QUESTIONS: dict[Dimension, tuple[str, str]] = {
    STATUS: ("f8", "status"),
    FIELD_FIT: ("f14", "bidang"),
    LEVEL_FIT: ("f15", "level"),
}


def without_copies(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions by primary key."""
    return submissions.dropDuplicates([SUBMISSIONS.key])


def get_latest_submissions(submissions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest submission for each value of `keys`, dropping rows with a null in any key column."""
    return last_per_key(submissions.where(all_set(*keys)), keys, SUBMISSION_ORDER)


def selected_option_key(question: str) -> Column:
    """Return the business key of the option selected for a question."""
    return option_key("questionnaire_id", question, f"{question}.kode")


def extract_answers(submissions: DataFrame) -> DataFrame:
    """Flatten submissions to the columns the facts need: business keys, amounts, scores and multi-select flags."""
    return submissions.select(
        *SUBMISSION_ORDER,
        utc_date("submitted_at").alias("submitted_on"),
        utc_date("received_at").alias("received_on"),
        "id_alumni",
        "id_prodi",
        "tahun_lulus",
        "perusahaan.id_perusahaan",
        F.col("perusahaan.nama_provinsi").alias("employer_province"),
        "wirausaha.id_wirausaha",
        *(f"studi_lanjut.{column}" for column in STUDY_KEY),
        *(
            selected_option_key(question).alias(f"{dim.role}_key")
            for dim, (question, _) in QUESTIONS.items()
        ),
        *AMOUNT_FIELDS,
        *SCORE_FIELDS,
        *MULTI_SELECT_FIELDS,
    )
