"""Reading, creating and writing the declared tables."""
