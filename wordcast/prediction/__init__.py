"""Model inference: next-word suggestion, completion, spelling correction and text generation."""
