"""Expressions for survey answers: predicates, text normalization and numeric conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The answers that count towards the symptom score.
SYMPTOM_SIGNS = {
    "growing_stress": "Yes",
    "changes_habits": "Yes",
    "coping_struggles": "Yes",
    "social_weakness": "Yes",
    "mood_swings": "High",
    "work_interest": "No",
}

_PADDING = " \u00a0"
_CLOSED_RANGE = r"^(\d{1,3})-(\d{1,3}) days\z"
_OPEN_RANGE = r"^(\d{1,3})\+ days\z"
_NEVER_INDOORS = "none, goes out daily"


def is_yes(question: str) -> Column:
    """Return whether the answer is exactly `Yes`, or null if the question was skipped."""
    return F.col(question) == "Yes"


def is_yes_or_no(question: str) -> Column:
    """Return whether the answer is exactly `Yes` or `No`, or null if the question was skipped."""
    return F.col(question).isin("Yes", "No")


def is_at_risk() -> Column:
    """Return whether a respondent reports growing stress and answered the treatment question."""
    return is_yes("growing_stress") & F.col("treatment").isNotNull()


def is_untreated() -> Column:
    """Return whether a respondent reports growing stress and receives no treatment."""
    return is_yes("growing_stress") & (F.col("treatment") == "No")


def is_withdrawal() -> Column:
    """Return whether a feed message withdraws its response, treating null as false."""
    return F.col("withdrawn").eqNullSafe(True)


def symptom_score() -> Column:
    """Count the answers matching `SYMPTOM_SIGNS`; null if any of those questions was skipped."""
    return sum(
        (F.col(question) == answer).cast("int")
        for question, answer in SYMPTOM_SIGNS.items()
    )


def tidy_text(text: Column) -> Column:
    """Normalize text to Unicode NFC and trim spaces and non-breaking spaces from both ends.

    Spark SQL has no normalization function, so its bundled ICU library handles non-ASCII text.
    """
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    non_ascii = F.when(
        F.octet_length(text) != F.length(text), F.btrim(nfc_text, F.lit(_PADDING))
    )
    return non_ascii.otherwise(F.trim(text))


def indoor_day_range(label: Column) -> Column:
    """Parse a days-indoors label into a struct of `min_days` and `max_days`, or null if invalid.

    `15-30 days` is 15 to 30, `61+ days` has no upper bound, and going out daily is 0 to 0.
    """
    text = F.lower(F.trim(label))

    def extract_int(pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group).try_cast("int")

    def build_range(low: Column, high: Column) -> Column:
        return F.struct(low.alias("min_days"), high.alias("max_days"))

    low = extract_int(_CLOSED_RANGE, 1)
    high = extract_int(_CLOSED_RANGE, 2)
    at_least = extract_int(_OPEN_RANGE, 1)
    return (
        F.when(text == _NEVER_INDOORS, build_range(F.lit(0), F.lit(0)))
        .when(low <= high, build_range(low, high))
        .when(at_least.isNotNull(), build_range(at_least, F.lit(None).cast("int")))
    )
