"""Jobs that fit a model and score the claims with it."""
