"""Run a job from the command line: ``python -m playlytics --help``."""

from playlytics.cli import main

if __name__ == "__main__":
    main()
