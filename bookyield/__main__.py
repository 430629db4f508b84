"""Entry point for `python -m bookyield` and for spark-submit."""

from bookyield.cli import main

main()
