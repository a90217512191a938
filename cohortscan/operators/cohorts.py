"""Select cohorts, pair them into the case and control arms of a study, and validate those pairs.

``memberships`` has ``cohort_id`` and ``sample_id``. A cohort's members are its distinct non-null
sample ids. The ``catalogue`` has one row per cohort, with ``cohort_name`` and ``source_dbs``.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.joins import (
    tiled_cross_join,
    collect_bounded,
    lookup_join,
    memory_size,
)
from cohortscan.operators.ranking import DEFAULT_SEED, seeded_hash, with_rank


class CohortError(ValueError):
    """Raised when two cohorts can't be compared."""


class CohortPair(NamedTuple):
    """The ids of a study's two cohorts."""

    cases: str
    controls: str


class CohortOrigin(NamedTuple):
    """A study's display title, and the first source database shared by its cohorts."""

    title: str
    database: str


def fingerprint() -> Column:
    """Return an aggregate expression for an order-independent checksum of a set of distinct rows."""
    return F.expr("concat_ws('-', count(*), hex(bit_xor(xxhash64(*))))")


@dataclass(frozen=True)
class Arms:
    """The members of a study, with precomputed counts, size and checksum.

    Attributes:
        members: One row per sample, with ``is_case``, ``is_control`` and any other attributes.
        size: The broadcast size of ``members`` in bytes.
        digest: A checksum of ``members``, for change detection.
    """

    members: DataFrame
    n_cases: int
    n_controls: int
    size: int
    digest: str

    @classmethod
    def of(cls, members: DataFrame) -> "Arms":
        """Build ``Arms`` by aggregating ``members``. This triggers a Spark job."""
        arm_counts = F.expr("count_if(is_case)"), F.expr("count_if(is_control)")
        return cls(
            members,
            *members.agg(*arm_counts, memory_size(members), fingerprint()).first(),
        )

    @property
    def n_total(self) -> int:
        """The number of cases plus controls; a sample in both arms counts twice."""
        return self.n_cases + self.n_controls

    def require_both(self) -> "Arms":
        """Return ``self``, or raise ``CohortError`` if either arm is empty."""
        if not (self.n_cases and self.n_controls):
            raise CohortError(
                f"an arm is empty: {self.n_cases} cases, {self.n_controls} controls"
            )
        return self

    def label(self, calls: DataFrame) -> DataFrame:
        """Join ``calls`` to the members on ``sample_id``, dropping calls from non-members."""
        return lookup_join(calls, self.members, "sample_id", size=self.size)


def select_cohort(
    participants: DataFrame, condition: Column | str, id_column: str = "sample_id"
) -> DataFrame:
    """Return the distinct non-null ids of participants matching ``condition``, as ``sample_id``."""
    selected = participants.filter(condition).select(
        F.col(id_column).alias("sample_id")
    )
    return selected.dropna().distinct()


def distinct_memberships(memberships: DataFrame) -> DataFrame:
    """Deduplicate (``cohort_id``, ``sample_id``) pairs, dropping null sample ids."""
    return (
        memberships.filter("sample_id IS NOT NULL")
        .select("cohort_id", "sample_id")
        .distinct()
    )


def get_cohort_members(memberships: DataFrame, cohort_id: str) -> DataFrame:
    """Return the ``sample_id`` of each member of the given cohort."""
    return select_cohort(memberships, F.col("cohort_id") == cohort_id)


def cohort_sizes(memberships: DataFrame) -> DataFrame:
    """Compute ``cohort_size`` for each non-empty cohort, including members without calls."""
    return (
        distinct_memberships(memberships)
        .groupBy("cohort_id")
        .agg(F.expr("count(*) AS cohort_size"))
    )


def cohort_digests(memberships: DataFrame) -> DataFrame:
    """Compute a ``digest`` of each non-empty cohort's members, for change detection."""
    return (
        distinct_memberships(memberships)
        .groupBy("cohort_id")
        .agg(fingerprint().alias("digest"))
    )


def arm_members(
    memberships: DataFrame, pair: CohortPair, disjoint: bool = False
) -> DataFrame:
    """Return one row per member of either cohort, with ``is_case`` and ``is_control`` flags.

    A sample in both cohorts has both flags set, or is dropped if ``disjoint`` is true.
    """
    cases, controls = pair
    is_case = F.col("cohort_id") == cases
    is_control = F.col("cohort_id") == controls
    pair_memberships = memberships.filter(
        (is_case | is_control) & F.expr("sample_id IS NOT NULL")
    )
    members = pair_memberships.groupBy("sample_id").agg(
        F.bool_or(is_case).alias("is_case"), F.bool_or(is_control).alias("is_control")
    )
    return members.filter("is_case != is_control") if disjoint else members


def arms_from_ids(cases: DataFrame, controls: DataFrame) -> Arms:
    """Build ``Arms`` from two DataFrames of ``sample_id``, for cohorts not in a catalogue."""
    memberships = cases.selectExpr("'cases' AS cohort_id", "sample_id").unionByName(
        controls.selectExpr("'controls' AS cohort_id", "sample_id")
    )
    return Arms.of(arm_members(memberships, CohortPair("cases", "controls")))


def get_common_origin(catalogue: DataFrame, pair: CohortPair) -> CohortOrigin:
    """Look up both cohorts, raising ``CohortError`` unless they have the same source databases."""
    rows = collect_bounded(
        catalogue.filter(F.col("cohort_id").isin(*pair)), "rows for two cohorts", 2
    )
    cohorts_by_id = {row.cohort_id: row for row in rows}
    for cohort_id in pair:
        if cohort_id not in cohorts_by_id:
            raise CohortError(f"unknown cohort {cohort_id!r}")
    cases, controls = (cohorts_by_id[cohort_id] for cohort_id in pair)
    if not cases.source_dbs or cases.source_dbs != controls.source_dbs:
        raise CohortError(
            f"the cohorts don't share their databases: {cases.source_dbs} and {controls.source_dbs}"
        )
    return CohortOrigin(
        f"{cases.cohort_name} vs {controls.cohort_name}", cases.source_dbs[0]
    )


def same_databases_sql(left: str, right: str) -> str:
    """Build SQL that checks two ``source_dbs`` arrays are non-empty and equal, including order."""
    return f"coalesce(size({left}) > 0 AND {left} = {right}, false)"


def _explode_ordered_pairs(df: DataFrame, array_column: str) -> DataFrame:
    """Explode the sorted ``array_column`` into one row per element pair, with ``a`` before ``b``."""
    other_columns = [name for name in df.columns if name != array_column]
    exploded = df.selectExpr("*", f"posexplode({array_column}) AS (_place, a)")
    return exploded.selectExpr(
        *other_columns,
        "a",
        f"explode(slice({array_column}, _place + 2, size({array_column}))) AS b",
    )


def audit_pairs(catalogue: DataFrame, memberships: DataFrame) -> DataFrame:
    """Report the sizes, overlap and compatibility of every pair of cohorts in the catalogue.

    Members are pre-aggregated to a count per combination of cohorts, so pairs are exploded from
    those few combinations rather than from every sample.
    """
    known_memberships = lookup_join(
        memberships, catalogue.select("cohort_id"), "cohort_id", "left_semi"
    )
    combinations = (
        distinct_memberships(known_memberships)
        .groupBy("sample_id")
        .agg(F.expr("sort_array(collect_list(cohort_id)) AS cohorts"))
        .groupBy("cohorts")
        .count()
    )
    overlaps = (
        _explode_ordered_pairs(combinations, "cohorts")
        .groupBy(F.expr("a AS cohort_a"), F.expr("b AS cohort_b"))
        .agg(F.expr("sum(count) AS n_overlap"))
    )
    cohort_struct = "struct(cohort_id, coalesce(cohort_size, 0) AS n, source_dbs)"
    cohorts = catalogue.join(
        cohort_sizes(known_memberships), "cohort_id", "left"
    ).selectExpr(cohort_struct)
    all_pairs = tiled_cross_join(cohorts.toDF("a"), cohorts.toDF("b"))
    pairs = all_pairs.filter("a.cohort_id < b.cohort_id").selectExpr(
        "a.cohort_id AS cohort_a",
        "b.cohort_id AS cohort_b",
        "a.n AS n_a",
        "b.n AS n_b",
        f"{same_databases_sql('a.source_dbs', 'b.source_dbs')} AS same_dbs",
    )
    return pairs.join(overlaps, ["cohort_a", "cohort_b"], "left").selectExpr(
        "cohort_a",
        "cohort_b",
        "n_a",
        "n_b",
        "coalesce(n_overlap, 0) AS n_overlap",
        "same_dbs",
        "same_dbs AND n_a > 0 AND n_b > 0 AS runnable",
    )


def match_controls(
    members: DataFrame, strata: list[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly match cases to controls within each stratum, deterministically for a given seed.

    The arms must be disjoint and the ``strata`` columns non-null. Returns one row per stratum and
    ``pair_no``; ``case_id`` or ``control_id`` is null where the other sample is unmatched.
    """
    sort_keys = [seeded_hash(seed, "sample_id"), "sample_id"]
    ranked = with_rank(
        members.select(*strata, "is_case", "sample_id"), sort_keys, [*strata, "is_case"]
    )
    return ranked.groupBy(*strata, F.expr("rank AS pair_no")).agg(
        F.expr("max(IF(is_case, sample_id, NULL)) AS case_id"),
        F.expr("max(IF(is_case, NULL, sample_id)) AS control_id"),
    )


def subsample_members(
    members: DataFrame, one_in: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``1 / one_in`` of each arm, rounded up, deterministically for a given seed."""
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    unpivot_sql = (
        "stack(2, 'cases', is_case, 'controls', is_control) AS (cohort_id, is_member)"
    )
    memberships = members.selectExpr("sample_id", unpivot_sql).filter("is_member")
    sort_keys = [seeded_hash(seed, "cohort_id", "sample_id"), "sample_id"]
    sampled = with_rank(memberships, sort_keys, ["cohort_id"]).filter(
        f"(rank - 1) * {one_in} < n_ranked"
    )
    return arm_members(sampled, CohortPair("cases", "controls"))
