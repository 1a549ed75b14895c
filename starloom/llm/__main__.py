"""Entry point for the corpus CLI. Run ``python -m starloom.llm --help`` for usage."""

from starloom.llm.commands import main

if __name__ == "__main__":
    main()
