-- Bases and qualities after the last default bad score.
SELECT file_id, read_idx, name1, substr(seq, length(regexp_extract(phred, '^.*[!-&]', 0)) + 1) AS seq, name2,
       substr(phred, length(regexp_extract(phred, '^.*[!-&]', 0)) + 1) AS phred
FROM parsed WHERE valid
