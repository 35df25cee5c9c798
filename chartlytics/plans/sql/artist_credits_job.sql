-- Chart entries of each single artist as lead and as guest. A piece of a credit is cut at its
-- joint separators only if every part charts as a credit of its own.
WITH credits AS (
    SELECT artist AS credit, count(*) AS n, count(DISTINCT song) AS songs FROM entries_table GROUP BY artist
), cut AS (
    SELECT credit, n, songs, string_split_regex(credit, '(?i) featuring | feat\. ') AS pieces FROM credits
), placed AS (
    SELECT credit, n, songs, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut
), parted AS (
    SELECT *, string_split_regex(piece, '(?i), | & | and | x | with ') AS parts FROM placed
), known AS (
    SELECT list(credit) AS names FROM credits
), named AS (
    SELECT credit, n, songs, place, unnest(CASE WHEN list_has_all(names, parts) THEN parts ELSE [piece] END) AS artist
    FROM parted, known
), roles AS (
    SELECT credit, artist, n, songs, min(place) = 1 AS leads FROM named WHERE artist <> '' GROUP BY ALL
)
SELECT artist,
       coalesce(sum(n) FILTER (leads), 0)::BIGINT AS lead_entries,
       coalesce(sum(n) FILTER (NOT leads), 0)::BIGINT AS guest_entries,
       sum(songs)::BIGINT AS songs
FROM roles
GROUP BY artist
