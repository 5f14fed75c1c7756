"""Entry point for ``python -m cityvane`` and ``spark-submit``."""

from cityvane.cli import main

main()
