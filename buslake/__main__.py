"""CLI entry point for `python -m buslake`."""

from buslake.cli import main

if __name__ == "__main__":
    main()
