import sys

from studymirror.cli import main

sys.exit(main())
