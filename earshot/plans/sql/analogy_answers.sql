SELECT file_path, line_no, words[1] AS word_a, words[2] AS word_b, words[3] AS word_c,
    coalesce([g FOR g IN guesses IF NOT list_contains(words[:3], g)][1], 'unknown') AS answer
FROM {{analogy_guesses}}
WHERE len(words) >= 3
