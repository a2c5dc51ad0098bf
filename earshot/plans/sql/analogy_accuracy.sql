WITH graded AS (
    SELECT len(words) = 4 AND guesses IS NOT NULL AND words[4] IN (SELECT token FROM {{known_words}}) AS is_question,
        [g FOR g IN guesses IF g = words[4] OR NOT list_contains(words[:3], g)][1] = words[4] AS is_reached
    FROM {{analogy_guesses}}
)
SELECT count(*) FILTER (is_question) AS n_questions, count(*) - n_questions AS n_skipped,
    count(*) FILTER (is_question AND is_reached) AS n_correct, n_correct / nullif(n_questions, 0) AS accuracy
FROM graded
