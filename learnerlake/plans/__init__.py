"""Dataset jobs: staging, reports, views and analytics built on the operators."""
