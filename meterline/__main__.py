"""CLI entry point for ``python -m meterline`` and ``spark-submit``."""

from meterline.cli import main

if __name__ == "__main__":
    main()
