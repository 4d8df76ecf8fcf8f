"""CLI entry point: run ``python -m vergence`` or pass this file to ``spark-submit``."""

from vergence.cli import main

if __name__ == "__main__":
    main()
