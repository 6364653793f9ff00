"""Feed loaders, the engagement report and the cost analytics built on them."""
