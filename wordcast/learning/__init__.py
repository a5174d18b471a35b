"""Models trained on the n-gram counts and the typing log, complementing the fixed formula."""
