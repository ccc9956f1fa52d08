"""Entry point for `python -m sylvamix` and for `spark-submit`."""

from sylvamix.cli import main

if __name__ == "__main__":
    main()
