"""Models trained on the corpus and on human labels."""
