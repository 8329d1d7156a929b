"""Run a corpus job from the command line: ``python -m finpanel.llm --help``."""

from finpanel.__main__ import main
from finpanel.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
