"""CLI: ``python -m lowtide.llm <job> --data-dir <folder> [options]``."""

from lowtide.catalog import discover_jobs
from lowtide.cli import main
from lowtide.llm import jobs

if __name__ == "__main__":
    main(
        offered=discover_jobs(jobs),
        program="lowtide.llm",
        description="Preparing text for training language models.",
    )
