-- The words with a nonzero vector.
SELECT token, vec::DOUBLE[] AS vec
FROM word_vectors
WHERE list_max(vec) > 0 OR list_min(vec) < 0
