"""Graph operators: DataFrame-to-DataFrame functions over edge and assignment tables."""
