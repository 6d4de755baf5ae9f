"""``python -m gistmill``: summarize a folder of article CSV files."""

import sys

from gistmill.jobs.csv_folder import main

if __name__ == "__main__":
    sys.exit(main())
