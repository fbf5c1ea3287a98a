-- Original beside its standard leading and trailing trims, with the kept lengths.
SELECT file_id, read_idx, seq AS original,
       substr(seq, length(regexp_extract(phred, '^.*[!-&]', 0)) + 1) AS leadingTrim,
       substr(seq, 1, length(regexp_extract(phred, '^[^!-&]*', 0))) AS trailingTrim,
       CAST(length(phred) - length(regexp_extract(phred, '^.*[!-&]', 0)) AS INTEGER) AS leading_kept,
       CAST(length(regexp_extract(phred, '^[^!-&]*', 0)) AS INTEGER) AS trailing_kept
FROM parsed WHERE valid
