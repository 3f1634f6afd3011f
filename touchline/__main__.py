"""CLI entry point. Run `python -m touchline` or pass this file to spark-submit."""

from touchline.cli import main

if __name__ == "__main__":
    main()
