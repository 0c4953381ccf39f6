"""The jobs of each data set, built from the operators."""
