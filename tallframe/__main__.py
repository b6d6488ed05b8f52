"""Entry point for ``python -m tallframe`` and spark-submit."""

from tallframe.cli import main

if __name__ == "__main__":
    main()
