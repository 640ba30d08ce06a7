"""Command-line entry point for the corpus jobs: ``python -m chronomart.llm``."""

import sys

from chronomart.cli import main
from chronomart.discovery import discover_jobs
from chronomart.llm import queries, token_files

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs([queries, token_files])))
