"""The feature mart and other model inputs, as pure functions of the normalised feeds."""
