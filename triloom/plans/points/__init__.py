"""k-nearest-neighbour (k-NN) classification, model evaluation and neighbour graphs."""
