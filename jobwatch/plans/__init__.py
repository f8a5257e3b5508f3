"""Reports and analyses assembled from the operators."""
