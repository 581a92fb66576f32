"""Training, evaluation, validation and explanation of models that predict ln(1 + sales) from the mart."""
