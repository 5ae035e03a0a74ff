"""Models trained on warehouse data: absorption probability, expected pay, rating segments and score imputation."""
