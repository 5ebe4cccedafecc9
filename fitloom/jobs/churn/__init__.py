"""Customer churn jobs: cleaning, encoding and boosted trees."""
