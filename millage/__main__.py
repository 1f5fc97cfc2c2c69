"""Entry point: run ``python -m millage`` or pass this file to ``spark-submit``."""

from millage.cli import main

if __name__ == "__main__":
    main()
