"""DataFrame -> DataFrame building blocks of the recommender and its analytics."""
