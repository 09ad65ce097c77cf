"""Entry point for `python -m stockflow` and for `spark-submit`."""

from stockflow.cli import main

if __name__ == "__main__":
    main()
