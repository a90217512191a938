"""Parse and validate variant ids in ``CHROM_BP_REF_ALT`` format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.formulas import with_derived_columns

AUTOSOMES = tuple(str(number) for number in range(1, 23))
CHROMOSOMES = (*AUTOSOMES, "X", "Y", "MT")

_LOCUS_PATTERN = r"^[^_]*_[0-9]{1,12}_[^_]*_[^_]*\z"
_AUTOSOME_LIST = ", ".join(f"'{name}'" for name in AUTOSOMES)


def chromosome(id_col: str = "variant_id") -> Column:
    """Return the text before the id's first underscore, or the whole id if it has none."""
    return F.substring_index(id_col, "_", 1)


def is_autosomal(id_col: str = "variant_id") -> Column:
    """Return whether the id starts with one of '1_' to '22_'."""
    return F.expr(
        f"contains({id_col}, '_')"
        f" AND substring_index({id_col}, '_', 1) IN ({_AUTOSOME_LIST})"
    )


def is_on_sex_chromosome(id_col: str = "variant_id") -> Column:
    """Return whether the id starts with 'X_' or 'Y_'. Supports Parquet predicate pushdown."""
    return F.expr(f"startswith({id_col}, 'X_') OR startswith({id_col}, 'Y_')")


def is_well_formed(id_col: str = "variant_id") -> Column:
    """Return whether the id has four non-empty parts, with 1 to 12 digits as the second."""
    return F.col(id_col).rlike(r"^[^_]+_[0-9]{1,12}_[^_]+_[^_]+\z")


def is_transition(id_col: str = "variant_id") -> Column:
    """Return true for transitions (A/G, C/T), false for transversions, and null otherwise."""
    suffix = f"substring({id_col}, -4)"
    has_four_parts = (
        f"octet_length({id_col}) - octet_length(replace({id_col}, '_')) = 3"
    )
    return F.expr(f"""CASE WHEN NOT {has_four_parts} THEN NULL
                 WHEN {suffix} IN ('_A_G', '_G_A', '_C_T', '_T_C') THEN true
                 WHEN {suffix} IN ('_A_C', '_C_A', '_A_T', '_T_A', '_C_G', '_G_C', '_G_T', '_T_G')
                 THEN false END""")


def with_locus(variants_df: DataFrame) -> DataFrame:
    """Split ``variant_id`` into ``chrom``, ``bp``, ``ref_allele`` and ``alt_allele``.

    All four are null unless the id has exactly four parts, with 1 to 12 digits as the second.
    ``chrom_number`` is 1 to 22 for autosomes and null otherwise.
    """
    steps = {
        "_parts": f"IF(variant_id RLIKE r'{_LOCUS_PATTERN}', split(variant_id, '_'), NULL)"
    }
    outputs = {
        "chrom": "_parts[0]",
        "bp": "bigint(_parts[1])",
        "ref_allele": "_parts[2]",
        "alt_allele": "_parts[3]",
        "chrom_number": f"IF(_parts[0] IN ({_AUTOSOME_LIST}), int(_parts[0]), NULL)",
    }
    return with_derived_columns(variants_df, steps, outputs)
