"""CLI entry point for the corpus jobs. Run ``python -m tallyhouse.llm list`` to list them."""

from tallyhouse.catalog import collect_jobs
from tallyhouse.cli import main
from tallyhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
