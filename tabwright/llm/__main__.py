"""Command line for the corpus jobs: ``python -m tabwright.llm list`` and ``run JOB --data FOLDER``."""

from tabwright.__main__ import main
from tabwright.llm.jobs import JOBS

if __name__ == "__main__":
    main(known={job.__name__: job for job in JOBS})
