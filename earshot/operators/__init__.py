"""Storage-agnostic DataFrame transformations and model trainers."""
