"""Tests for the training-data operators. All texts and labels generated here are synthetic."""
