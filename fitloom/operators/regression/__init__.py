"""Linear, logistic and penalised regression."""
