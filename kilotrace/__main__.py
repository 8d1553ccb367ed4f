import sys

from kilotrace.cli import main

sys.exit(main())
