"""Entry point for `python -m courtcast`."""

from courtcast.cli import main

if __name__ == "__main__":
    main()
