"""A small synthetic biobank for tests, with data as dirty as the table schemas allow."""

import math
import random
from datetime import timedelta
from itertools import product

from cohortscan.sources.results_csv import HEADER
from tests.support import utc

NAN = math.nan
SAMPLES = [-7, 0, 2**40, *range(1, 260)]
# Ids that are not valid loci, and ids that need escaping in CSV files or directory names.
EDGE_CASE_IDS = [
    *(
        "",
        " ",
        "1",
        "1_",
        "NaN",
        "Variant",
        "1_5_A",
        "1__A_G",
        "1_5__",
        "_5_A_G",
        "01_5_A_G",
    ),
    *(
        "1_x_A_G",
        "1_+5_A_G",
        "1_1234567890123_A_G",
        "1_007_A_G",
        "1_7_A_G",
        "23_5_A_G",
        "x_5_A_G",
    ),
    *(
        "Un_k41_9_A_G",
        "1_9_A_A",
        "1_9_a_g",
        " 1_9_A_G ",
        '2_9_A_G,"T"',
        "2_9_A_\\",
        "é/=%_9_A_G",
    ),
    *("1_9_\U0001f9ec_G", "1_9_Ａ_G", "1_999999999999_A_G", f"3_9_{'ACGT' * 200}_A"),
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a/b",
    "a-b",
    "100%",
    "_hidden",
    "it's",
    "Søvn",
    "søvn",
    "x=1",
    "a+b*",
    "007",
]
PANEL = [
    (f"{chrom}_{bp}_A_{alt}", chrom, bp)
    for chrom in ("1", "2", "10", "X")
    for bp, alt in (
        (100, "C"),
        (100, "G"),
        (250_100, "G"),
        (500_100, "G"),
        (500_101, "G"),
    )
]
RARE_VARIANTS = [
    f"{chrom}_{bp * 90_001}_C_T"
    for chrom in ("1", "7", "X", "Y", "MT")
    for bp in range(60)
]
TRAITS = ("myopia", "gout", "migraine", "insomnia")


def _random_timestamp(rng: random.Random):
    boundary = rng.choice([utc(2023, 1, 1), utc(2023, 4, 1), utc(2024, 1, 1)])
    return boundary + timedelta(microseconds=rng.choice([-1, 0, 1, 10**11]))


def _make_calls(rng: random.Random) -> list[tuple]:
    call_types = ["het"] * 12 + ["hom"] * 5 + [None, "HOM", "hom ", "half"]
    rows = [(999, None, "no_call", None, None, run, utc(2023, 2, 2)) for run in (1, 2)]
    for index, sample in enumerate(SAMPLES[:-8]):
        variants = [
            PANEL[0][0],
            None,
            *rng.sample(RARE_VARIANTS, 2),
            *rng.sample(EDGE_CASE_IDS, 2),
        ]
        for block in range(1, len(PANEL) - 1, 3):
            has_haplotype = rng.random() < (0.5 if sample % 2 else 0.25)
            noise = 0.07 if block % 2 else 0.01
            markers = [marker for marker, *_ in PANEL[block : block + 3]]
            variants += [
                marker for marker in markers if has_haplotype != (rng.random() < noise)
            ]
        if index < 24:
            variants += [
                f"5_{n}_G_T" for n in range(3 * index - index % 2, 3 * index + 6)
            ]
        for run in rng.sample(range(-3, 40), rng.choice([1, 1, 1, 2, 3])):
            timestamp = _random_timestamp(rng)
            for variant in variants + rng.sample(variants, 2):
                depth = rng.choice([None, 9, 10, 30, 40])
                quality = rng.choice([None, 19, 20, 99])
                if rng.random() < 0.97 or variant == PANEL[0][0]:
                    rows.append(
                        (
                            sample,
                            variant,
                            rng.choice(call_types),
                            depth,
                            quality,
                            run,
                            timestamp,
                        )
                    )
    duplicate_sample_rows = [
        (1000 + row[0], *row[1:]) for row in rows if row[0] in (30, 31)
    ]
    return rows + duplicate_sample_rows + rows[:50] + [rows[9]] * 2000


def _make_participants(rng: random.Random) -> list[tuple]:
    return [
        (
            sample,
            rng.choice(["F", "M"] * 6 + ["U", "f", None]),
            rng.choice([1949, 1950, 1959, 1960, 1988, 1988, 1990, -5, None]),
            rng.choice([*EDGE_CASE_TEXTS[:7], None]),
            rng.choice(["north", "north", "south", "south", "South", "", "it's", None]),
            rng.choice(
                ["never", " NEVER ", "Former", "current ", "\tnever", "declined", None]
            ),
            rng.choice(
                [None, [], [None], *[rng.choices([*EDGE_CASE_TEXTS, None], k=4)] * 6]
            ),
            utc(2024, 5, 5) if rng.random() < 0.1 else None,
        )
        for sample in SAMPLES[:40] + SAMPLES[45:]
    ]


def _make_cohort_members(rng: random.Random) -> list[tuple]:
    rows = [("only_nulls", None, _random_timestamp(rng))] * 2
    for trait in TRAITS:
        for sample in [*SAMPLES, None, None, 5000]:
            is_case = rng.random() < (
                0.1 if trait == "gout" else 0.3 + 0.3 * ((sample or 0) % 2)
            )
            assigned_arm = "cases" if is_case else "controls"
            arms = ["cases", "controls"] if rng.random() < 0.03 else [assigned_arm]
            rows += [(f"{trait}_{arm}", sample, _random_timestamp(rng)) for arm in arms]
    rows += [
        (cohort_id, rng.choice(SAMPLES), _random_timestamp(rng))
        for cohort_id in EDGE_CASE_TEXTS * 2
    ]
    return (
        rows
        + rows[::9]
        + [
            (cohort_id, sample, _random_timestamp(rng))
            for cohort_id, sample, _ in rows[::7]
        ]
    )


def _cohorts() -> list[tuple]:
    sources = [[], [None], [None], ["a", "b"], ["b", "a"], ["A"], ["a"], []]
    arms = product(TRAITS, ("cases", "controls"))
    return [
        *((f"{trait}_{arm}", f'{trait}, "{arm}"', ["a"]) for trait, arm in arms),
        *(
            (cohort_id, "Odd", databases)
            for cohort_id, databases in zip(EDGE_CASE_TEXTS, sources)
        ),
        ("only_nulls", "Nobody", ["a"]),
    ]


def _make_requests() -> list[tuple]:
    myopia = ("myopia_cases", "myopia_controls")
    gout = ("gout_cases", "gout_controls")
    rows = [
        myopia,
        (*myopia, None, 0.5, None, None, "same"),
        (*gout, "genotype_calls", 0.0, True, "lrt", "same"),
        (*gout, None, 0.0, False, "lrt", "../up and away"),
        ("gout_cases", "gout_cases", None, None, None, None, ""),
        (" ", "a/b"),
        (*myopia, None, NAN),
        (*myopia, "Genotype_Calls", None, None, "wald"),
        (*myopia, None, -1.0, None, "LRT"),
        (None, "myopia_controls"),
        ("a-b", "100%"),
        ("", "Søvn"),
        ("only_nulls", "gout_controls"),
        ("007", "gout_controls"),
    ]
    return [(index - 2, *row) for index, row in enumerate(rows)]


def _make_summaries(rng: random.Random) -> list[tuple]:
    variant_aliases = [
        "1_9_A_G",
        "1_9_G_A",
        "chr1_9_g_a",
        "CHRchr1_9_A_G",
        "1_8_T_C",
        "1_8_C_T",
        "chr",
    ]
    variants = (
        variant_aliases
        + EDGE_CASE_IDS
        + [marker for marker, *_ in PANEL[:8]]
        + ["1_8_AT_A", "1_8_A_AT"]
    )

    def random_frequency() -> float | None:
        edge_cases = [
            None,
            NAN,
            math.inf,
            -9.0,
            0.0,
            0.001,
            0.25,
            0.75,
            0.999,
            1.0,
            1.5,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.4 else rng.uniform(0.05, 0.6)

    def random_size() -> int | None:
        return rng.choice([None, 0, -3, 3, 40, 40, 1000, 1000, 1000, 7001, 150_000])

    rows = [
        (
            *(
                row_id,
                rng.choice(["gout", "a-b", ""]),
                rng.choice(EDGE_CASE_TEXTS[2:9]),
            ),
            *(
                rng.choice(variants),
                random_frequency(),
                random_size(),
                random_frequency(),
                random_size(),
                random_frequency(),
            ),
            _random_timestamp(rng),
        )
        for row_id in range(-5, 1500)
    ]
    return rows + rows[::11]


def _make_result_lines(rng: random.Random) -> list[tuple]:
    variants = (
        EDGE_CASE_IDS
        + RARE_VARIANTS[:90]
        + [marker for marker, *_ in PANEL] * 3
        + ["2_0_A_G", "MT_5_A_G"]
    )
    # Deliberately malformed or unusual numeric fields.
    edge_cases = ["", "NaN"] * 6 + [
        "nan",
        "#err",
        " 1",
        "1e999",
        "Infinity",
        "0x1p3",
        "1d",
        "-0",
        "0",
    ]
    edge_cases += ["+1.5E-4", "5.", ".5", "1e", "-", "1" * 19, "١"]

    def make_field(value: object) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.06 else str(value)

    def make_line() -> str:
        score = rng.choice(
            [1.3, 7.30103, 323.30621, 900, -0.5, 9, *[rng.expovariate(1)] * 5]
        )
        values = (rng.random(), 100, rng.choice([0.05, 0.95, 0.01, 0.4]), 200)
        values += (rng.gauss(0, 0.3), rng.choice([0.1, 0.2, 0.25, -0.1]), score)
        record = ",".join([rng.choice(variants), *map(make_field, values)])
        return rng.choice(
            [record] * 25 + ["", HEADER, record[:9], record + ",", record + "\n"]
        )

    files = (
        ["tinnitus_discovery.csv"] * 4
        + ["tinnitus_replication.csv"] * 2
        + ["é/ %.csv", ""]
    )
    rows = [(row_id, rng.choice(files), make_line()) for row_id in range(-3, 1200)]
    return [
        *rows,
        (5000, "untested.csv", "1_5_A_G,,,,,,,"),
        (5001, "headers.csv", HEADER),
    ]


def _make_genes(rng: random.Random) -> list[tuple]:
    rows = [
        (1, "REVERSED", "1", 3_000_000, 900_000),
        (2, "FAR", "2", 10**13, 10**13 + 5),
    ]
    rows += [
        (4, "RIGHT", "10", 150, 160),
        (3, "LEFT", "10", -50, 50),
        (5, None, "10", 20, 50),
    ]
    for gene_id in range(10, 30):
        start = rng.randrange(0, 9_000_000, 450_005)
        length = rng.choice([0, 90_001, 2_400_000])
        symbol = rng.choice(["SAME", None])
        rows.append((gene_id, symbol, rng.choice("17X"), start, start + length))
    return rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table in random order, keyed by table name."""
    rng = random.Random(seed)
    consequences = [
        "stop_gained",
        "frameshift",
        "splice_site",
        "Frameshift",
        "intron",
        None,
    ]
    tables = {
        "genotype_calls": _make_calls(rng),
        "participants": _make_participants(rng),
        "cohorts": _cohorts(),
        "cohort_members": _make_cohort_members(rng),
        "study_requests": _make_requests(),
        "freq_summaries": _make_summaries(rng),
        "result_lines": _make_result_lines(rng),
        "variant_annotations": [
            (variant, rng.choice([None, 1, 5, 10, 11, 777]), rng.choice(consequences))
            for variant in rng.choices(
                RARE_VARIANTS + EDGE_CASE_IDS + ["9_9_A_T"], k=700
            )
        ],
        "genes": _make_genes(rng),
        "marker_panel": list(PANEL),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
