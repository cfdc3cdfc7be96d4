"""Generic DataFrame operators that are feed-agnostic and do not assume uniform key distribution."""
