"""Run a corpus job from the command line: ``python -m qxbook.llm JOB --data FOLDER``."""

from qxbook.cli import main
from qxbook.jobs import discover_jobs
from qxbook.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
