"""CLI entry point for `python -m geoevents` and `spark-submit`."""

from geoevents.cli import main

if __name__ == "__main__":
    main()
