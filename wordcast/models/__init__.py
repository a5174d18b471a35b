"""Model variants, alternative smoothing methods, and pruning and packing for on-device use."""
