-- A row is a token over the bytes from start to stop, with the token that follows it in its word.
-- Each step contracts every word's leftmost pair of least rank: the pair's first row goes, its second becomes
-- the merged token, and the row before learns of that. A word that has no pair to contract is done.
WITH RECURSIVE parts AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS done FROM word_bytes
    UNION ALL (
        WITH choices AS (
            SELECT word, min((merged::BIGINT << 32) + start) AS head, min((merged::BIGINT << 32) + stop) AS tail
            FROM parts JOIN merges USING (token, following)
            WHERE NOT done
            GROUP BY word
        ), pairs AS (
            SELECT word, (head >> 32)::INT AS merged, (head & 2147483647)::INT AS head, (tail & 2147483647)::INT AS tail
            FROM choices
        )
        SELECT word, if(start = tail, head, start), stop, if(start = tail, merged, token),
               if(stop = head, merged, following), merged IS NULL
        FROM parts LEFT JOIN pairs USING (word)
        WHERE NOT done AND start IS DISTINCT FROM head
    )
)
SELECT word, token FROM parts WHERE done ORDER BY start
