"""Quality checks on loan numbers, the only join key between a loan's records and its terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim, upper, zeroifnull

from loanlake.layout import LOAN_ID


def find_loan_number_variants(raw: DataFrame) -> DataFrame:
    """Return lowercase or space-padded loan numbers along with their normalized form.

    Loan numbers are matched exactly, so each variant is treated as a separate loan. If
    ``tidy_rows`` is positive, the variant's records are likely missing from the history of the
    loan with the normalized number.
    """
    normalized_id = upper(trim(LOAN_ID))
    variants = (
        raw.filter(col(LOAN_ID) != normalized_id)
        .groupBy(LOAN_ID, normalized_id.alias("tidy_number"))
        .agg(count("*").alias("n_rows"), F.min("record_id").alias("first_record_id"))
    )
    row_counts = raw.groupBy(col(LOAN_ID).alias("tidy_number")).count()
    return variants.join(row_counts, "tidy_number", "left").select(
        *variants.columns, zeroifnull("count").alias("tidy_rows")
    )


def compute_terms_coverage(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the loans in each file with missing or conflicting origination terms.

    Reports by servicer or credit score depend on the quality of this join. Loans with terms but
    no records are counted under a null ``file_name``.
    """
    loans = raw.select("file_name", LOAN_ID).dropna(subset=LOAN_ID).distinct()
    version_counts = (
        terms.drop("terms_file_id")
        .dropna(subset=LOAN_ID)
        .distinct()
        .groupBy(LOAN_ID)
        .count()
    )
    n_versions = col("count")
    return (
        loans.join(version_counts, LOAN_ID, "full")
        .groupBy("file_name")
        .agg(
            count("*").alias("n_loans"),
            count_if(n_versions.isNull()).alias("n_without_terms"),
            count_if(n_versions > 1).alias("n_conflicting"),
            (count(n_versions) / count("*")).alias("covered_share"),
        )
    )
