"""The biobank's standing studies. Jobs run on these unless they are given other cohorts."""

from cohortscan.operators.cohorts import CohortPair

GOUT = CohortPair("gout_cases", "gout_controls")
INSOMNIA = CohortPair("insomnia_cases", "insomnia_controls")
MIGRAINE = CohortPair("migraine_cases", "migraine_controls")
MYOPIA = CohortPair("myopia_cases", "myopia_controls")
