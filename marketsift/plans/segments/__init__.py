"""Product models: features, market segments, segment classifiers and the unit-price model."""
