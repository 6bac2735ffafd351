"""Command-line entry point for the text jobs: ``python -m starweigh.llm JOB CORPUS``."""

from starweigh import cli
from starweigh.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs([jobs]))
