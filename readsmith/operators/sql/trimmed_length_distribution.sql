-- Per file and standard-trimmed length: number of valid reads.
SELECT file_id, CAST(length(regexp_extract(phred, '^[^!-&]*', 0)) AS INTEGER) AS length, count(*) AS reads
FROM parsed WHERE valid
GROUP BY 1, 2
