"""Entry point for ``python -m moodtide`` and ``spark-submit``."""

from moodtide.cli import main

if __name__ == "__main__":
    main()
