"""Policy scope tables: which 6-digit products each law covers, per country.

The hand-kept code lists mix chapters, headings and subheadings, and name a
bloc rather than its members. These operators expand headings to their
subheadings within the same HS edition and blocs to their member countries.
The code lists, the catalogue and the member list are dimension tables whose
size is bounded by the HS nomenclature and the number of countries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE_COLUMNS = (
    "country", "due_diligence_policy", "year_signature", "year_implementation",
    "classification", "code", "parent_code", "level",
)
SCOPE_COLUMNS = (
    "reporter_iso", "reporter_desc", "due_diligence_policy", "year_signature",
    "year_implementation", "classification", "code", "parent_code",
)
SCOPE_ORDER = ("year_signature", "year_implementation", "code")

# Bloc regulation assumed for listed members that the code list does not name.
DEFAULT_POLICY = "Concordia Timber Regulation"
# HS chapters whose headings serve as unregulated (placebo) controls.
PLACEBO_CHAPTERS = ("06", "07", "08", "09", "10", "11")


def hierarchy_expand(codes: DataFrame, catalogue: DataFrame, level_up: str = "4") -> DataFrame:
    """Replace each code at ``level_up`` by its direct children in the same edition.

    The law's attributes are carried over; code, parent_code and level come
    from the catalogue. Codes at other levels, and parents without a child in
    their own edition, produce nothing. Repeated input rows repeat.
    """
    parents = codes.where(F.col("level") == level_up).select(
        "country", "due_diligence_policy", "year_signature", "year_implementation",
        "classification", F.col("code").alias("parent_code"),
    )
    children = catalogue.select("classification", "parent_code", "code", "level")
    return parents.join(children, ["classification", "parent_code"]).select(*CODE_COLUMNS)


def regulated_codes(codes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Level-6 rows as listed plus expanded level-4 rows; nothing de-duplicated."""
    direct = codes.where(F.col("level") == "6").select(*CODE_COLUMNS)
    return direct.unionByName(hierarchy_expand(codes, catalogue, "4"))


def placebo_codes(
    codes: DataFrame, catalogue: DataFrame, chapters: Sequence[str] = PLACEBO_CHAPTERS
) -> DataFrame:
    """Headings under the chosen chapters, expanded to their subheadings."""
    chosen = codes.where(F.col("parent_code").isin(list(chapters)))
    return hierarchy_expand(chosen, catalogue, "4")


def member_expand(
    members: DataFrame, codes: DataFrame, default_policy: str = DEFAULT_POLICY
) -> DataFrame:
    """Attach each listed member to every law whose code list names it.

    Names match exactly; a member matching none falls back to the bloc
    regulation, so a misspelt name silently joins the bloc.
    """
    laws = codes.select("country", "due_diligence_policy").distinct()
    return members.join(laws, members["reporter_desc"] == laws["country"], "left").select(
        "reporter_desc",
        "reporter_iso",
        F.coalesce(laws["due_diligence_policy"], F.lit(default_policy)).alias(
            "due_diligence_policy"
        ),
    )


def build_scope(
    hs6: DataFrame, members: DataFrame, codes: DataFrame, default_policy: str = DEFAULT_POLICY
) -> DataFrame:
    """One row per member and 6-digit row of its law(s)."""
    attached = member_expand(members, codes, default_policy)
    return attached.join(hs6, "due_diligence_policy").select(*SCOPE_COLUMNS)


def regulated_scope(
    codes: DataFrame, catalogue: DataFrame, members: DataFrame,
    default_policy: str = DEFAULT_POLICY,
) -> DataFrame:
    return build_scope(regulated_codes(codes, catalogue), members, codes, default_policy)


def placebo_scope(
    codes: DataFrame, catalogue: DataFrame, members: DataFrame,
    chapters: Sequence[str] = PLACEBO_CHAPTERS, default_policy: str = DEFAULT_POLICY,
) -> DataFrame:
    return build_scope(placebo_codes(codes, catalogue, chapters), members, codes, default_policy)
