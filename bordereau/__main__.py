"""Entry point for `python -m bordereau` and `spark-submit`."""

from bordereau.cli import main

main()
