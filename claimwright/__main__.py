import sys

from claimwright.cli import main

sys.exit(main())
