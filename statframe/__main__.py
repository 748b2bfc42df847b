"""Entry point for ``python -m statframe``."""

from statframe.cli import main

if __name__ == "__main__":
    main()
