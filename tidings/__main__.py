"""Entry point for ``python -m tidings``."""

from tidings.cli import main

if __name__ == "__main__":
    main()
