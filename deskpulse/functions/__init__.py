"""Column functions: booking and event rules, exact money, row order and UTC time."""
