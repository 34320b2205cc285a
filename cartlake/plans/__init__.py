"""Table definitions for each layer, written as pure DataFrame transformations."""
