"""Run a job with `python -m driftwork JOB TABLES`, or by passing this file to `spark-submit`."""

from driftwork.cli import main

if __name__ == "__main__":
    main()
