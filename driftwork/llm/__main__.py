"""Run a corpus job with `python -m driftwork.llm`."""

from driftwork.cli import main
from driftwork.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
