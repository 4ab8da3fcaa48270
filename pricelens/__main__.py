"""``python -m pricelens``: see :mod:`pricelens.cli`."""

from pricelens.cli import main

if __name__ == "__main__":
    main()
