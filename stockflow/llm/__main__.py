"""Command-line entry point for the corpus jobs: `python -m stockflow.llm --help`."""

from stockflow.cli import main
from stockflow.jobs import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(["llm"]))
