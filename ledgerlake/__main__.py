import sys

from ledgerlake.cli import main

main(sys.argv[1:])
