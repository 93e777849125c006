import sys

from mdspark.cli import main

sys.exit(main())
