"""CLI entry point for the corpus jobs: ``python -m samefolk.llm list``."""

from samefolk.cli import main

if __name__ == "__main__":
    main(areas=["llm"])
