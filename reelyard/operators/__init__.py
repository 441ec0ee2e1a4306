"""Domain-agnostic DataFrame operators designed to handle heavy key skew."""
