"""Read-only analyses of the inputs and of a billing run."""
