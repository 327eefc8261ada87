"""End-to-end jobs. Each public job takes (spark, folder) where ``folder``
holds the Parquet tables ratings, movies, rating_lines and movie_lines."""
