"""Case-control genetic association studies on Spark.

This module exports the core API, from reading genotype calls to writing results. End-to-end jobs
are in ``plans`` and ``streaming``, and their reusable transformations are in ``operators``.
"""

import sys

from pyspark import cloudpickle

from cohortscan.operators.association import ScanOptions, associate
from cohortscan.operators.cohorts import (
    Arms,
    CohortError,
    CohortPair,
    arms_from_ids,
    select_cohort,
)
from cohortscan.operators.frequencies import frequency_table
from cohortscan.operators.plots import Thinning, manhattan_points
from cohortscan.plans.studies import case_control_study, study_with_report
from cohortscan.sources.plink_reader import read_plink
from cohortscan.sources.plink_writer import write_plink
from cohortscan.sources.results_csv import read_csv, write_csv
from cohortscan.sources.scratch import ScratchScope
from cohortscan.sources.tables import Biobank, read_genotypes
from cohortscan.sources.vcf_reader import read_vcf
from cohortscan.sources.vcf_writer import write_vcf

__all__ = [
    "Arms",
    "Biobank",
    "CohortError",
    "CohortPair",
    "ScanOptions",
    "ScratchScope",
    "Thinning",
    "arms_from_ids",
    "associate",
    "case_control_study",
    "frequency_table",
    "manhattan_points",
    "read_csv",
    "read_genotypes",
    "read_plink",
    "read_vcf",
    "select_cohort",
    "study_with_report",
    "write_csv",
    "write_plink",
    "write_vcf",
]

# Serialize the few functions that run in Python workers by value, so the package doesn't
# have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
