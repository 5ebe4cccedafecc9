"""Heart exam jobs: validation, logistic regression, pruned decision trees and random forests."""
