"""Reports and models over device tables, their feeds, their id lists and the lookup client's logs."""
