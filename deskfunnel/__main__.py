"""CLI entry point. Run `python -m deskfunnel`, or pass this file to `spark-submit`."""

from deskfunnel.cli import main

if __name__ == "__main__":
    main()
