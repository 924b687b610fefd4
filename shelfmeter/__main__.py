import sys

from shelfmeter.cli import main

sys.exit(main())
