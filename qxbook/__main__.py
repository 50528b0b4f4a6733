"""Entry point for ``python -m qxbook`` and ``spark-submit``."""

from qxbook.cli import main

if __name__ == "__main__":
    main()
