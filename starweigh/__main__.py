"""Entry point for ``python -m starweigh`` and for ``spark-submit``."""

from starweigh.cli import main

if __name__ == "__main__":
    main()
