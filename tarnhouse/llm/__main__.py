"""Command-line entry point for the corpus jobs: ``python -m tarnhouse.llm``."""

from tarnhouse.cli import main
from tarnhouse.llm.jobs import CORPUS_JOBS

raise SystemExit(main(commands=CORPUS_JOBS))
