"""Column expressions for id normalization, tag sets, typed literals and UTC time."""
