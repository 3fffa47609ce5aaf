"""Models trained on request outcomes, exposed as DataFrame transformations."""
