"""Generic DataFrame operators that take keys and columns as arguments and work on any table."""
