"""Entry point for ``python -m knotwork`` and ``spark-submit``."""

from knotwork.jobs.cli import main

if __name__ == "__main__":
    main()
