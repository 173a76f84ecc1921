"""Models trained on Spark: classifiers, topic models, word embeddings and segmentation."""
