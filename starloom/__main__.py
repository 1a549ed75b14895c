"""CLI entry point for ``python -m starloom`` and ``spark-submit starloom/__main__.py``."""

from starloom.cli import main

if __name__ == "__main__":
    main()
