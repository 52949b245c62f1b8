"""Entry point of ``python -m tallyhouse.llm``."""

from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
