-- Standard trailing trim, then reads of at least 36 bases.
SELECT file_id, read_idx, name1, substr(seq, 1, k) AS seq, substr(phred, 1, k) AS phred, CAST(k AS INTEGER) AS length
FROM (SELECT *, length(regexp_extract(phred, '^[^!-&]*', 0)) AS k FROM parsed WHERE valid)
WHERE k >= 36
