-- The same contraction for long words, in one step per rank instead of one per pair. A learned merge only
-- creates pairs of higher rank, so the next leftmost pairs are the other occurrences of the same one; of
-- overlapping occurrences, as in "aaaa", they are every second.
WITH RECURSIVE parts AS (
    SELECT word, start, start + 1 AS stop, token, following, false AS done FROM word_bytes
    UNION ALL (
        WITH ranked AS MATERIALIZED (
            SELECT word, start, stop, merged FROM parts JOIN merges USING (token, following) WHERE NOT done
        ), occurrences AS (
            SELECT *, lag(stop) OVER (PARTITION BY word ORDER BY start) IS DISTINCT FROM start AS opens_run
            FROM ranked SEMI JOIN (SELECT word, min(merged) AS merged FROM ranked GROUP BY word) USING (word, merged)
        ), pairs AS MATERIALIZED (
            SELECT word AS paired_word, start AS head, stop AS tail, merged
            FROM occurrences
            QUALIFY (start - max(if(opens_run, start, 0)) OVER (ORDER BY start)) // (stop - start) % 2 = 0
        )
        SELECT word, coalesce(own.head, start), stop, coalesce(own.merged, token),
               coalesce(next.merged, following), word NOT IN (SELECT paired_word FROM pairs)
        FROM parts
        ANTI JOIN pairs gone ON start = gone.head
        LEFT JOIN pairs own ON start = own.tail
        LEFT JOIN pairs next ON stop = next.head AND word = next.paired_word
        WHERE NOT done
    )
)
SELECT word, token FROM parts WHERE done ORDER BY start
