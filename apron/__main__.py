"""Entry point for ``python -m apron`` and for ``spark-submit``."""

from apron.cli import main

if __name__ == "__main__":
    main()
