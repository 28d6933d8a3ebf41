"""Entry point for ``python -m fundatlas`` and for ``spark-submit``."""

from fundatlas.cli import main

if __name__ == "__main__":
    main()
