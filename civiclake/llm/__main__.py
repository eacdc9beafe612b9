"""Run a corpus job from the command line: python -m civiclake.llm JOB DATA_DIR."""

from civiclake.cli import main
from civiclake.jobs import discover_jobs
from civiclake.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs]))
