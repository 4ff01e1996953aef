"""Entry point for ``python -m prospectra`` and ``spark-submit``."""

from prospectra.cli import main

if __name__ == "__main__":
    main()
