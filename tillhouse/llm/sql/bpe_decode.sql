SELECT text, unhex(string_agg(coalesce(spelling, error('unknown token id ' || token)), '' ORDER BY position)) AS bytes
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
