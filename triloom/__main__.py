"""Entry point for ``python -m triloom`` and ``spark-submit``."""

from triloom.cli import main

if __name__ == "__main__":
    main()
