"""Entry point for ``python -m flowcast`` and for ``spark-submit``."""

from flowcast.cli import main

if __name__ == "__main__":
    main()
