"""Column-level building blocks: cleaning, segmentation, SimHash and Hamming distance."""
