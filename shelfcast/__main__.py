"""Run ``python -m shelfcast --help`` for the list of jobs."""

from shelfcast.cli import main

main()
