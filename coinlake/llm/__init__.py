"""Training-text operators: cleaning, near-duplicate joins, mixing, packing
and token files over tables of documents, vectors and conversations."""
