import sys

from askmill.cli import main

sys.exit(main())
