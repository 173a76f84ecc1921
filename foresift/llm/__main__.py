"""Run one corpus report: ``python -m foresift.llm --help``."""

from foresift.cli import main
from foresift.jobs import discover_jobs
from foresift.llm import reports

if __name__ == "__main__":
    main(jobs=discover_jobs(reports))
