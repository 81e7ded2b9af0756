"""Command-line entry point."""

from reachtally.cli import main

if __name__ == "__main__":
    main()
