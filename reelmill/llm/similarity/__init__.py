"""Document similarity joins and near-duplicate removal based on the Jaccard similarity of word shingles."""
