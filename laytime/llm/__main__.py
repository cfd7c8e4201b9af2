"""Run a corpus job from the command line: ``python -m laytime.llm JOB DATA_DIR [options]``."""

from laytime.cli import main
from laytime.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
