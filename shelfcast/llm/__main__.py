"""Run a corpus report from the command line: ``python -m shelfcast.llm --help``."""

from shelfcast.cli import main
from shelfcast.llm import queries

main(modules=[queries])
