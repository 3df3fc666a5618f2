import sys

from lossledger.cli import main

sys.exit(main())
