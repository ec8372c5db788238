"""Run a corpus job from the command line."""

from martwright.cli import get_module_jobs, main
from martwright.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
