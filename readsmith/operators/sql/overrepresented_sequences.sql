-- Whole sequences with at least 2 copies and at least 0.1% of a file's non-empty reads.
SELECT file_id, seq, count, count / n AS share
FROM (SELECT file_id, upper(seq) AS seq, count(*) AS count,
             sum(count(*)) OVER (PARTITION BY file_id) AS n
      FROM parsed WHERE valid AND length(seq) > 0 GROUP BY 1, 2)
WHERE count >= 2 AND count / n >= 0.001
