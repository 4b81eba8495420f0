-- Age-rating rows, one per id, unchanged.
-- _silver_created_at is a run stamp and is not compared.
SELECT DISTINCT * FROM age_ratings
