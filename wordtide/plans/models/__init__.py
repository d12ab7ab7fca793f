"""Models trained on posts: classifiers, topics, clusters and word vectors."""
