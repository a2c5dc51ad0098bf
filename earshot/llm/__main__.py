"""CLI entry point for the corpus jobs: ``python -m earshot.llm <job> --data-dir ... --out-dir ...``."""

from earshot.cli import jobs_in, main
from earshot.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_in(jobs))
