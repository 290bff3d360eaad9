"""CLI entry point for the corpus jobs: ``python -m edgewise.llm JOB DATA_DIR``."""

from edgewise.cli import main
from edgewise.jobs.catalog import all_jobs
from edgewise.llm import jobs

if __name__ == "__main__":
    main(jobs=all_jobs([jobs]))
