"""Entry point for `python -m sheetwarden` and for `spark-submit`."""

from sheetwarden.cli import main

if __name__ == "__main__":
    main()
