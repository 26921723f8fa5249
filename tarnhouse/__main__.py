"""CLI entry point for ``python -m tarnhouse``."""

from tarnhouse.cli import main

raise SystemExit(main())
