"""Run a job with `python -m starsift`, or by passing this file to `spark-submit`."""

from starsift.cli import main

if __name__ == "__main__":
    main()
