"""Command-line entry point for running a corpus job."""

from cardsignal.cli import main
from cardsignal.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
