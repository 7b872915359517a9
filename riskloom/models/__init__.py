"""Customer segmentation, classifier training and scoring."""
