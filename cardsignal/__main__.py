"""Entry point for ``python -m cardsignal`` and ``spark-submit``."""

from cardsignal.cli import main

if __name__ == "__main__":
    main()
