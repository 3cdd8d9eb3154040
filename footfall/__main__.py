"""CLI entry point. Run `python -m footfall`, or pass this file to `spark-submit`."""

from footfall.cli import main

if __name__ == "__main__":
    main()
