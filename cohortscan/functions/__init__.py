"""Expressions and formulas for calls, loci, model fits and p-values. None triggers a Spark job."""
