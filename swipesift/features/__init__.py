"""Feature definitions, derivation and selection."""
