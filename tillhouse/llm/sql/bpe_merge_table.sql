-- Every way in which two tokens make up a third. A token's id is also the rank of the merges that yield it.
CREATE TABLE merges AS
WITH splits AS (SELECT token, spelling, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary)
SELECT head.token AS token, tail.token AS following, splits.token AS merged
FROM splits
JOIN vocabulary head ON head.spelling = left(splits.spelling, cut)
JOIN vocabulary tail ON tail.spelling = substr(splits.spelling, cut + 1)
