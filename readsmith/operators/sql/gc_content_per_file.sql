-- Per file and integer GC percentage (reads without A/C/G/T left out).
SELECT file_id, CAST(floor(100.0 * gc / acgt) AS INTEGER) AS gc_percent, count(*) AS reads
FROM (SELECT file_id, length(s) - length(regexp_replace(s, '[ACGT]', '', 'g')) AS acgt,
             length(s) - length(regexp_replace(s, '[GC]', '', 'g')) AS gc
      FROM (SELECT file_id, upper(seq) AS s FROM parsed WHERE valid))
WHERE acgt > 0
GROUP BY 1, 2
