"""CLI entry point for ``python -m pingtrail``."""

from pingtrail.cli import main

if __name__ == "__main__":
    main()
