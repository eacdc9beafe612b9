"""Entry point for `python -m civiclake` and for spark-submit."""

from civiclake.cli import main

if __name__ == "__main__":
    main()
