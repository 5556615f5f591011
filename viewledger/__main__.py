"""Entry point for `python -m viewledger` and for `spark-submit`."""

from viewledger.cli import main

if __name__ == "__main__":
    main()
