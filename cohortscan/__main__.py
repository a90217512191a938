"""Entry point for ``python -m cohortscan``."""

from cohortscan.cli import main

main()
