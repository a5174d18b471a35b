"""Update stored counts and models, and validate saved results before use."""
