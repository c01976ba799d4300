"""CLI entry point for ``python -m foregauge`` and ``spark-submit foregauge/__main__.py``."""

from foregauge.cli import main

if __name__ == "__main__":
    main()
