"""Entry point for ``python -m signalbox`` and for ``spark-submit``."""

from signalbox.cli import main

if __name__ == "__main__":
    main()
