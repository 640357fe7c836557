"""Entry point for `python -m reelshift` and for `spark-submit`."""

from reelshift.cli import main

if __name__ == "__main__":
    main()
